"""Loading JSON records with inferred types, snake-cased names and appending them to a table.

Files may hold one JSON object per line or whole JSON arrays (``multi_line``).
Types and timestamps are inferred from the data, names are snake-cased
(``Trip_Pickup_DateTime`` becomes ``trip_pickup_date_time``), and fields
that are null in every record are dropped, as schema inference on the
records would. The rows are appended to a Parquet table folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import exact_cast
from meterline.plans.rides import snake_case


def read_json_normalized(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> DataFrame:
    """JSON records with inferred types and timestamps and snake-cased column names."""
    records = (
        spark.read.option("inferTimestamp", "true")
        .option("multiLine", str(multi_line).lower())
        .option("allowNonNumericNumbers", "true")
        .json(list(paths))
    )
    named = records.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in records.columns])
    counts = named.agg(*[F.count(c).alias(c) for c in named.columns]).first()
    return named.select(*[c for c in named.columns if counts[c] > 0])


def load_json_normalized(spark: SparkSession, paths: Sequence[str], table_path: str,
                         multi_line: bool = False) -> DataFrame:
    """Append the normalised records to the table at ``table_path``; return the whole table.

    Its columns are those of all batches together, with the types they were first stored
    with. A later value that doesn't fit its column's type, such as 2.5 where whole numbers
    are stored, fails the load, and the table stays as it was.
    """
    table = spark.read.option("mergeSchema", "true")
    try:
        stored = {f.name: f.dataType for f in table.parquet(table_path).schema}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = {}
    records = read_json_normalized(spark, paths, multi_line)
    typed = [exact_cast(f.name, f.dataType, stored.get(f.name, f.dataType)).alias(f.name) for f in records.schema]
    records.select(*typed).write.mode("append").parquet(table_path)
    return table.parquet(table_path)

"""Stored tables and partitions that are replaced in place.

A replacement is written beside the table first. Spark swaps it in when the whole
job has succeeded, so a failed job leaves the earlier content, and a finished one
leaves a single copy. The folder given must belong to the table alone. One job
at a time may replace a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The one partition of a table that is replaced as a whole.
_WHOLE = "table_copy"


def replace_partitions(rows: DataFrame, path: str, column: str, also: Iterable[str | date] = ()) -> int:
    """Replace the partitions of ``column`` that ``rows`` hold; return the number of rows written.

    Partitions named by ``also`` are emptied if no row belongs to them any more.
    The files of all other partitions stay as they are.
    """
    written = Observation()
    measures = F.count("*").alias("rows"), F.collect_set(column).alias("partitions")
    (
        rows.observe(written, *measures)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for value in set(also) - set(written.get["partitions"]):
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return written.get["rows"]


def replace_table(df: DataFrame, path: str) -> int:
    """Make ``df`` the content of the table at ``path``; return its number of rows."""
    return replace_partitions(df.withColumn(_WHOLE, F.lit("current")), path, _WHOLE, ["current"])


def table_files(path: str) -> str:
    """The folder that holds the current files of a table written by ``replace_table``."""
    return f"{path}/{_WHOLE}=current"


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``replace_table`` keeps at ``path``."""
    return spark.read.parquet(table_files(path))


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

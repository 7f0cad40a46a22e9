"""Raw files loaded into native tables, each replaced in place: CSV files, and Parquet files that differ in form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import exact_cast
from meterline.sources.csv import external_csv
from meterline.sources.replace import replace_table, stored_table, table_files
from meterline.sources.tables import external_table


@dataclass
class RawFiles:
    """The files of one raw table: name patterns and the declared columns."""

    patterns: Sequence[str]
    schema: T.StructType


def load_raw_tables(spark: SparkSession, files: Mapping[str, RawFiles], folder: str) -> DataFrame:
    """Register each table's files, copy them into a native table below ``folder``, and count both.

    Table ``x`` becomes ``external_x`` over the files and ``x`` over the copy. A line
    that doesn't fit the declared columns fails the load, and the earlier copy stays.
    """
    counts = []
    for name, source in files.items():
        path = f"{folder}/{name}"
        # One pass over the files, which are slow to unpack, both counts and copies them.
        read = replace_table(external_csv(spark, f"external_{name}", source.patterns, source.schema), path)
        external_table(spark, name, table_files(path))
        counts.append((name, read, stored_table(spark, path).count()))
    return spark.createDataFrame(counts, "table_name string, external_rows long, native_rows long")


def load_drifted_files(spark: SparkSession, folders: Sequence[str], schema: T.StructType, path: str) -> int:
    """Load Parquet files whose column names, order and types changed over time into one table at ``path``.

    Names match whatever their case. A column that a file lacks is NULL there. A column
    that ``schema`` doesn't name, or a value that doesn't fit its type, fails the load, and the
    earlier table stays. Files of the same form are read in one scan. Returns the number of rows.
    """
    forms: dict[str, list[str]] = {}
    every = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
    for file in sorted(every.inputFiles()):
        forms.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    parts = []
    for files in forms.values():
        rows = spark.read.parquet(*files)
        found = {f.name.lower(): f for f in rows.schema}
        unknown = found.keys() - {f.name.lower() for f in schema}
        if unknown:
            raise ValueError(f"{files[0]} has columns that the table lacks: {sorted(unknown)}")
        columns = [
            exact_cast(found[f.name.lower()].name, found[f.name.lower()].dataType, f.dataType) if f.name.lower() in found
            else F.lit(None).cast(f.dataType)
            for f in schema
        ]
        parts.append(rows.select(*(c.alias(f.name) for c, f in zip(columns, schema, strict=True))))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionAll(part)
    return replace_table(table, path)

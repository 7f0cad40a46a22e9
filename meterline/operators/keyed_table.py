"""A Parquet table keyed by columns, with idempotent upserts.

Plain Parquet has no MERGE, so the table keeps one folder per merge,
``writer=<name>/version=<n>``, holding that merge's rows. A read resolves each
key to one row: by default the row merged last, or, with a ``prefer`` order,
the row first under that order whatever merge wrote it. Resolution is a
``row_number() == 1`` filter over the key, which Spark limits inside each map
task before the shuffle, so a key written many times costs little.

Each merge is one write job of one version folder with dynamic partition
overwrite: the folder appears whole at job commit, and writing the same
version again (a replayed stream batch) replaces it instead of adding rows.
Every writer numbers its own versions, so streams with different checkpoints
can merge into one table without replacing each other's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.relational import first_per_key

WRITER, VERSION, MERGED_AT = "writer", "version", "merged_at"


def stream_writer(batch: DataFrame) -> str:
    """Writer name of the stream that ``batch`` belongs to: its checkpoint's query id."""
    return f"stream-{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    version: int,
    prefer: Sequence[Column] | None = None,
    unique: bool = False,
    writer: str = "job",
) -> None:
    """Merge ``batch`` into the keyed table at ``path`` as ``writer``'s version ``version``.

    Rows of the batch that share a key are first reduced to one, the first
    under ``prefer`` (or any one of equal rows when there is no preference).
    A caller whose batch is already unique per key says so with ``unique``
    and saves that shuffle.
    """
    if not unique:
        order = list(prefer) if prefer else [F.col(c).asc_nulls_last() for c in batch.columns if c not in keys]
        batch = first_per_key(batch, keys, order)
    rows = batch.withColumns(
        {MERGED_AT: F.current_timestamp(), WRITER: F.lit(writer), VERSION: F.lit(version).cast("long")}
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WRITER, VERSION)
        .parquet(path)
    )


def read_keyed(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    prefer: Sequence[Column] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """The table's current rows: one per key.

    Without ``prefer`` the row merged last wins; with it, the row first under
    ``prefer`` wins, ties going to the later merge. With a ``schema``, a
    table that has no merge yet reads as empty instead of failing.
    """
    if schema is None:
        versions = spark.read.parquet(path)
    else:
        added = {MERGED_AT: T.TimestampType(), WRITER: T.StringType(), VERSION: T.LongType()}
        full = T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])
        try:
            versions = spark.read.schema(full).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            versions = spark.createDataFrame([], full)
    order = [*(prefer or []), F.col(MERGED_AT).desc(), F.col(VERSION).desc()]
    return first_per_key(versions, keys, order).drop(MERGED_AT, WRITER, VERSION)


def compact(spark: SparkSession, path: str, new_path: str, keys: Sequence[str],
            prefer: Sequence[Column] | None = None) -> DataFrame:
    """Write the resolved rows of ``path`` as version 0 of a new table at ``new_path``."""
    current = read_keyed(spark, path, keys, prefer)
    upsert(current, new_path, keys, 0, prefer)
    return read_keyed(spark, new_path, keys, prefer)

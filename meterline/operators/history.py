"""A table of versions: which values each key had, and between which dates.

Each delivery is a full list of keys with their values on one day. The versions that
hold now are one table, replaced with every delivery. Versions that ended are
kept by the day they ended on and never read again by an update, so its cost
doesn't grow with the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sources.replace import read_if_stored, replace_partitions, replace_table, table_files

FROM, TO = "valid_from", "valid_to"


def compared(current: DataFrame, delivery: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key with its ``old`` version, its ``new`` values and whether a new version ``begins``.

    Both sides hold every key, so they are merged by key on the executors. Left to
    itself, Spark collects one side on the driver while it is small enough, with every delivery anew.
    """
    values = [c for c in delivery.columns if c not in keys]
    known = current.select(*keys, F.struct(*values, FROM).alias("old")).hint("merge")
    both = known.join(delivery.select(*keys, F.struct(*values).alias("new")), list(keys), "full")
    differs = F.col("old").isNull()
    for value in values:
        differs = differs | ~F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    return both.withColumn("begins", F.col("new").isNotNull() & differs)


def take_delivery(delivery: DataFrame, path: str, keys: Sequence[str], day: date) -> None:
    """Bring the history at ``path`` up to date with what held on ``day``.

    A new version begins on ``day`` where a key is new or any other column of the
    delivery differs from the key's current version; NULL is a value like any other. Keys
    that the delivery leaves out keep their current version. Taking the latest
    delivery again changes nothing; an earlier one is refused. Each key must be
    delivered once.
    """
    spark = delivery.sparkSession
    values = [c for c in delivery.columns if c not in keys]
    stored = T.StructType([*delivery.schema.fields, T.StructField(FROM, T.DateType())])
    current = read_if_stored(spark, table_files(f"{path}/current"), stored)
    latest = current.agg(F.max(FROM)).first()[0]
    if latest and latest > day:
        raise ValueError(f"the history already holds versions from {latest}, after the delivery of {day}")

    both = compared(current, delivery, keys)
    ended = both.where("begins and old is not null").select(*keys, "old.*", F.lit(day).alias(TO))
    # A run that stops after this step finds the same ended versions again and replaces them.
    replace_partitions(ended, f"{path}/ended", TO)
    held = [F.when(F.col("begins"), F.col(f"new.{v}")).otherwise(F.col(f"old.{v}")).alias(v) for v in values]
    since = F.when(F.col("begins"), F.lit(day)).otherwise(F.col(f"old.{FROM}")).alias(FROM)
    replace_table(both.select(*keys, *held, since), f"{path}/current")


def history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is NULL for current ones."""
    current = spark.read.parquet(table_files(f"{path}/current")).withColumn(TO, F.lit(None).cast("date"))
    return current.unionByName(read_if_stored(spark, f"{path}/ended", current.schema))

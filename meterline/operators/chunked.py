"""Ordered calculations over keys too large for one task.

A few keys may hold all rows: a topic has a handful of partitions, and one pair
of locations a large share of all trips. The rows of a key are therefore cut into
chunks along the order, each chunk is worked on by itself, and one small row per
chunk carries what the next ones need from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Span of the order column that one task handles for one key.
OFFSETS_PER_CHUNK = 1_000_000
SECONDS_PER_CHUNK = 86_400


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Equality of all ``names``, where NULLs are equal."""
    same = F.lit(True)
    for name in names:
        same = same & left[name].eqNullSafe(right[name])
    return same


def running_max(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, span: int = OFFSETS_PER_CHUNK
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key's rows with a lower ``order``, NULL if there is none.

    ``order`` is a whole number. Rows that share it don't count for one another.
    """
    cut = df.withColumn("_chunk", F.floor(F.col(order) / span))
    chunks = cut.groupBy(*keys, "_chunk").agg(F.max(value).alias("_greatest"))
    lower_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(*keys, "_chunk", F.max("_greatest").over(lower_chunks).alias("_before")).alias("before")
    lower_rows = Window.partitionBy(*keys, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    inside = cut.withColumn("_inside", F.max(value).over(lower_rows))
    joined = inside.join(before, _same(inside, before, [*keys, "_chunk"]), "left")
    return joined.select(*(inside[c] for c in df.columns), F.greatest("_before", "_inside").alias(name))


def neighbour_gaps(df: DataFrame, keys: Sequence[str], event_time: str, span: int = SECONDS_PER_CHUNK) -> DataFrame:
    """Seconds between neighbouring events of each key, as ``gap`` and how often it occurs, ``times``.

    Events are counted per second before anything is ordered, so a busy key has at
    most ``span`` rows in a chunk. Events of one second have gaps of 0. Each key's
    first event has a NULL gap, hence every key has a row. Rows without an event
    time are left out.
    """
    second = F.unix_seconds(event_time)
    seconds = df.where(F.col(event_time).isNotNull()).groupBy(*keys, second.alias("_at")).agg(F.count("*").alias("_events"))
    cut = seconds.withColumn("_chunk", F.floor(F.col("_at") / span))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    inside = cut.withColumn("_previous", F.lag("_at").over(in_chunk))
    # The first second of a chunk follows the last one of the key's chunk before.
    edges = cut.groupBy(*keys, "_chunk").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    across = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))
    return (
        inside.where("_previous is not null")
        .select(*keys, (F.col("_at") - F.col("_previous")).alias("gap"), F.lit(1).cast("long").alias("times"))
        .unionAll(edges.select(*keys, F.col("_first") - across, F.lit(1).cast("long")))
        .unionAll(cut.where("_events > 1").select(*keys, F.lit(0).cast("long"), F.col("_events") - 1))
    )

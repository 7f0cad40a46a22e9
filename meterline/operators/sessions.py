"""Sessions of events per key, split where the gap in event time exceeds a limit.

Two forms with the same result:

* ``session_aggregate`` for tables. A key's events are first cut into fixed
  time chunks (an hour by default) and sessionised inside each (key, chunk)
  with a gaps-and-islands pass, so a key holding a large share of all rows
  is spread over many tasks instead of landing in one. A local session can
  only continue into a neighbouring chunk when it lies within one gap of the
  chunk's edge; only those edge sessions, at most two per key and chunk, are
  stitched per key in a second, small pass. Every other local session is
  already final.
* ``streaming_session_aggregate`` for streams, on Spark's ``session_window``,
  whose state holds only the open sessions of each key.

A row joins a session when its event time is at most ``gap`` after the
previous row's (exactly ``gap`` joins). Rows without an event time are left
out. The reported bounds are the rows' own times: least ``start_time`` and
greatest ``event_time``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest gap, in event time, between two rows of one session.
SESSION_GAP = "5 minutes"

# Time chunk that bounds the rows one task sessionises for one key.
SESSION_CHUNK = "1 hour"

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def interval_micros(text: str) -> int:
    """``'5 minutes'`` -> 300000000."""
    count, unit = text.split()
    return int(count) * _MICROS[unit.rstrip("s").lower()]


def session_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    start_time: str,
    gap: str = SESSION_GAP,
    chunk: str = SESSION_CHUNK,
) -> DataFrame:
    """One row per key and session: least ``start_time``, greatest ``event_time``, row count."""
    gap_us, chunk_us = interval_micros(gap), interval_micros(chunk)
    if chunk_us <= gap_us:
        raise ValueError("the chunk must be longer than the session gap")
    keys = list(keys)
    ts = F.unix_micros(F.col(event_time))
    rows = events.where(F.col(event_time).isNotNull()).select(
        *keys, F.col(start_time).alias("_first"), F.col(event_time).alias("_last"),
        ts.alias("_ts"), F.floor(ts / F.lit(chunk_us)).alias("_chunk"),
    )

    # Sessions inside each (key, chunk): a row more than one gap after the previous starts one.
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_ts")
    starts = F.coalesce(F.col("_ts") - F.lag("_ts").over(in_chunk), F.lit(gap_us + 1)) > gap_us
    numbered = rows.withColumn("_starts", starts.cast("int")).withColumn(
        "_island", F.sum("_starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = numbered.groupBy(*keys, "_chunk", "_island").agg(
        F.min("_ts").alias("_s"),
        F.max("_ts").alias("_e"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.count("*").alias("_hits"),
    )

    # Only sessions within one gap of a chunk edge can continue across it.
    chunk_start = F.col("_chunk") * F.lit(chunk_us)
    near_edge = ((F.col("_s") - chunk_start) <= gap_us) | ((chunk_start + F.lit(chunk_us) - F.col("_e")) <= gap_us)
    final = local.where(~near_edge)
    edges = local.where(near_edge)

    # Stitch the edge sessions of each key across chunks with the same gap rule.
    across = Window.partitionBy(*keys).orderBy("_s")
    edge_starts = F.coalesce(F.col("_s") - F.lag("_e").over(across), F.lit(gap_us + 1)) > gap_us
    stitched = (
        edges.withColumn("_starts", edge_starts.cast("int"))
        .withColumn("_merged", F.sum("_starts").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "_merged")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_hits").alias("_hits"))
    )
    sessions = final.select(*keys, "_first", "_last", "_hits").unionByName(
        stitched.select(*keys, "_first", "_last", "_hits")
    )
    return sessions.select(
        *keys,
        F.col("_first").alias(start_time),
        F.col("_last").alias(event_time),
        F.col("_hits").cast("long").alias("num_hits"),
    )


def streaming_session_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    start_time: str,
    gap: str = SESSION_GAP,
) -> DataFrame:
    """The same sessions for a watermarked stream, on Spark's ``session_window``."""
    return (
        events.where(F.col(event_time).isNotNull())
        .groupBy(*keys, F.session_window(F.col(event_time), gap).alias("_session"))
        .agg(
            F.min(start_time).alias(start_time),
            F.max(event_time).alias(event_time),
            F.count("*").alias("num_hits"),
        )
        .select(*keys, start_time, event_time, "num_hits")
    )

"""Analyses of the trip topic: sessions, the gaps between trips, drill-downs, busy pairs, and how records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.chunked import neighbour_gaps, running_max
from meterline.operators.sessions import SESSION_GAP, session_aggregate

PAIR = ("PULocationID", "DOLocationID")
GAP_FRACTIONS = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p97": 0.97}

# Lag in seconds that the session stream's watermark still lets through.
WATERMARK_DELAY = 5

SESSION_COLUMNS = (*PAIR, "lpep_pickup_datetime", "lpep_dropoff_datetime", "num_hits")


def trip_sessions(decoded: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions per location pair, split by gaps over ``gap`` in dropoff time.

    NULL location ids form their own pair; redelivered copies count. A busy
    pair is sessionised hour by hour in parallel and stitched at the hours'
    edges, so no task holds a whole pair.
    """
    return session_aggregate(decoded, PAIR, "lpep_dropoff_datetime", "lpep_pickup_datetime", gap)


def top_sessions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most trips, ties by pair and times ascending, NULLs first."""
    return sessions.orderBy(
        F.col("num_hits").desc(),
        *[F.col(c).asc_nulls_first() for c in SESSION_COLUMNS[:4]],
    ).limit(k)


def session_drilldown(decoded: DataFrame, pu: int, do: int, start: str, end: str) -> DataFrame:
    """One pair's trips with pickup at or after ``start`` and dropoff at or before ``end``."""
    return (
        decoded.where(
            (F.col("PULocationID") == pu)
            & (F.col("DOLocationID") == do)
            & (F.col("lpep_pickup_datetime") >= F.to_timestamp(F.lit(start)))
            & (F.col("lpep_dropoff_datetime") <= F.to_timestamp(F.lit(end)))
        )
        .select(
            "msg_partition",
            "msg_offset",
            "lpep_pickup_datetime",
            "lpep_dropoff_datetime",
            *PAIR,
        )
        .orderBy("lpep_pickup_datetime", "lpep_dropoff_datetime", "msg_partition", "msg_offset")
    )


def busiest_pairs(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Location pairs carrying at least ``share`` of all decoded trips, with their counts.

    Counts are exact: a grouped count with a map-side partial step, whose
    state per task is bounded by the number of distinct pairs. The total adds
    up the grouped counts, so both share one pass over the trips.
    """
    counts = decoded.groupBy(*PAIR).agg(F.count("*").alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    return counts.where(F.col("trips") >= F.lit(share) * total)


def session_gaps(decoded: DataFrame, session_gap: int = 300) -> DataFrame:
    """How far apart the dropoffs of each location pair follow one another, in seconds.

    Percentiles are exact, from one counter per distinct gap. ``gaps_over_300``
    (named after ``session_gap``) counts the gaps that split the pair into sessions,
    so it shows how another session gap would change their number. A pair with one
    trip has no gap.
    """
    gaps = neighbour_gaps(decoded, PAIR, "lpep_dropoff_datetime")
    times = F.when(F.col("gap").isNotNull(), F.col("times")).otherwise(0)
    measured = gaps.groupBy(*PAIR).agg(
        F.sum(times).alias("gaps"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.percentile("gap", list(GAP_FRACTIONS.values()), F.col("times")).alias("_percentiles"),
        F.sum(F.when(F.col("gap") > session_gap, F.col("times")).otherwise(0)).alias(f"gaps_over_{session_gap}"),
    )
    fractions = [F.col("_percentiles")[k].alias(name) for k, name in enumerate(GAP_FRACTIONS)]
    return measured.select(*PAIR, "gaps", "min_gap", *fractions, "max_gap", f"gaps_over_{session_gap}")


def delivery_report(decoded: DataFrame) -> DataFrame:
    """How each topic partition's records arrived, by day of publication.

    ``decoded`` are all records with their ``decoded`` flag. A record is redelivered
    when an earlier offset of its partition holds the same value. Its lag is how far
    its dropoff lies behind the latest one that came before it, which is what a
    watermark delay has to cover.
    """
    day = F.to_date("publish_ts").alias("publish_day")
    arrived = decoded.select(
        "msg_partition", "msg_offset", day, "decoded", F.when(F.col("decoded"), F.unix_seconds("lpep_dropoff_datetime")).alias("dropoff")
    )
    behind = running_max(arrived, ["msg_partition"], "msg_offset", "dropoff", "latest")
    lag = F.coalesce(F.greatest(F.col("latest") - F.col("dropoff"), F.lit(0)), F.lit(0))
    days = behind.groupBy("msg_partition", "publish_day").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("decoded")).alias("undecodable"),
        F.count_if(lag > WATERMARK_DELAY).alias(f"lag_over_{WATERMARK_DELAY}"),
        F.max(lag).alias("max_lag"),
    )
    # The records of a day that aren't the first with their value are redelivered.
    values = decoded.where("decoded").select("msg_partition", "msg_offset", day, F.sha2("value", 256).alias("digest"))
    first = values.groupBy("msg_partition", "digest").agg(F.min_by("publish_day", "msg_offset").alias("publish_day"))
    fresh = first.groupBy("msg_partition", "publish_day").agg(F.count("*").alias("fresh"))
    redelivered = F.col("records") - F.col("undecodable") - F.coalesce("fresh", F.lit(0))
    return days.join(fresh, ["msg_partition", "publish_day"], "left").select(
        "msg_partition", "publish_day", "records", "undecodable", redelivered.alias("redelivered"),
        f"lag_over_{WATERMARK_DELAY}", "max_lag",
    )

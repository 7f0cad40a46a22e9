"""Small daily summaries of trips that answer questions about any longer period.

A day's summary holds exact counts and mergeable sketches: one of its fares, for
percentiles, and two of its locations and routes, for distinct counts. A sketch has a
bounded size however many trips the day has, so a year is answered from a few
hundred small rows. Replacing a day's summary corrects every period that holds it.
Estimates may differ between two runs, within their error, since sketches sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.relational import union_tagged
from meterline.plans.marts import FARE_FRACTIONS, FARE_NAMES, fare_qualifies
from meterline.sources.replace import replace_partitions

# Size of a fare sketch. Its ranks are off by 0.5 % of the trips at most, in 99 of 100 cases.
FARE_SKETCH_SIZE = 1_000

# Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 %.
DISTINCT_SKETCH_BITS = 14

PERIODS = ("week", "month", "quarter", "year")
YEAR = "year"


def summarise_days(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """One summary per service and day of the staged trips that count for fare percentiles."""
    trips = union_tagged({"Green": green_staged, "Yellow": yellow_staged}).where(fare_qualifies())
    fare = F.col("fare_amount").cast("double")
    route = F.concat_ws("-", "pickup_locationid", "dropoff_locationid")
    return trips.groupBy("service_type", F.to_date("pickup_datetime").alias("day")).agg(
        F.count("*").alias("trips"),
        F.max(fare).alias("max_fare"),
        F.kll_sketch_agg_double(fare, FARE_SKETCH_SIZE).alias("fares"),
        F.hll_sketch_agg("pickup_locationid", DISTINCT_SKETCH_BITS).alias("pickup_locations"),
        F.hll_sketch_agg(route, DISTINCT_SKETCH_BITS).alias("routes"),
    )


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store the summaries of all days in the table at ``path``, one partition per year."""
    replace_partitions(summaries.withColumn(YEAR, F.year("day")).hint("rebalance", YEAR), path, YEAR)


def replace_days(summaries: DataFrame, days: Sequence[date], path: str) -> None:
    """Replace the stored summaries of ``days``; a day without a new summary has none afterwards.

    A summary of any other day fails the job before anything is replaced.
    """
    wrong = F.raise_error(F.format_string("a summary of %s is not of the days to replace", "day")).cast("date")
    named = F.col("day").isin(list(days))
    new = summaries.withColumn("day", F.when(named, F.col("day")).otherwise(wrong)).withColumn(YEAR, F.year("day"))
    years = {d.year for d in days}
    others = summaries.sparkSession.read.parquet(path).where(F.col(YEAR).isin(list(years)) & ~named)
    replace_partitions(others.unionByName(new).hint("rebalance", YEAR), path, YEAR, years)


def period_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Trips, distinct places and fare percentiles per service and week, month, quarter and year.

    Only the stored summaries are read. Weeks start on Monday.
    """
    starts = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS)))
    days = spark.read.parquet(path).withColumn("_in", starts).select("*", "_in.*")
    merged = days.groupBy("service_type", "period", "period_start").agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("pickup_locations")).alias("pickup_locations"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        F.max("max_fare").alias("max_fare"),
        F.kll_merge_agg_double("fares", FARE_SKETCH_SIZE).alias("_fares"),
    )
    ranks = (F.kll_sketch_get_quantile_double("_fares", F.lit(f)).alias(n) for f, n in zip(FARE_FRACTIONS, FARE_NAMES, strict=True))
    return merged.select("*", *ranks).drop("_fares")

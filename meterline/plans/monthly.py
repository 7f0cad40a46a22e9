"""The trip fact and the revenue mart, stored by month, with single months replaced.

A provider sometimes delivers a month again, with trips corrected or taken out. Trips
that share a key share their pickup time, so the redelivery alone decides which
rows of the month survive staging, and revenue is grouped by the same month.
Both tables are therefore replaced in one partition each, and other months' files
are left alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.marts import monthly_zone_revenue
from meterline.plans.trips import stage_green_trips, stage_yellow_trips, trip_fact
from meterline.sources.replace import replace_partitions

MONTH = "month"


def _fact(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame) -> DataFrame:
    fact = trip_fact(stage_green_trips(green_raw), stage_yellow_trips(yellow_raw), zones)
    return fact.withColumn(MONTH, F.trunc("pickup_datetime", "month"))


def _revenue(fact: DataFrame) -> DataFrame:
    return monthly_zone_revenue(fact).withColumn(MONTH, F.col("revenue_month").cast("date"))


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trip fact."""
    return spark.read.parquet(f"{folder}/trip_fact").drop(MONTH)


def stored_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The stored revenue per month, pickup zone and service."""
    return spark.read.parquet(f"{folder}/monthly_zone_revenue").drop(MONTH)


def store_months(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame, folder: str) -> None:
    """Build both tables below ``folder`` from all raw trips."""
    replace_partitions(_fact(green_raw, yellow_raw, zones).hint("rebalance", MONTH), f"{folder}/trip_fact", MONTH)
    fact = zones.sparkSession.read.parquet(f"{folder}/trip_fact")
    replace_partitions(_revenue(fact), f"{folder}/monthly_zone_revenue", MONTH)


def reload_month(month: date, green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame, folder: str) -> None:
    """Replace one month of both tables by what a redelivery of that month's raw trips holds.

    ``month`` is its first day. A redelivered trip of another month fails the job
    before anything is replaced.
    """
    wrong = F.raise_error(F.format_string("a trip picked up at %s is not of the month %s", "pickup_datetime", F.lit(str(month))))
    own = F.when(F.col(MONTH) == F.lit(month), F.col(MONTH)).otherwise(wrong.cast("date"))
    fact = _fact(green_raw, yellow_raw, zones).withColumn(MONTH, own)
    replace_partitions(fact, f"{folder}/trip_fact", MONTH, [month])
    stored = zones.sparkSession.read.parquet(f"{folder}/trip_fact").where(F.col(MONTH) == F.lit(month))
    replace_partitions(_revenue(stored), f"{folder}/monthly_zone_revenue", MONTH, [month])

"""Named trip check queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.config import configure, run_folder
from meterline.jobs.trips import fact_table, green_staged, yellow_staged
from meterline.plans import marts, trip_checks, trips
from meterline.sources.raw import read_table
from meterline.sources.tables import materialize

# Reference time of the freshness report: just past the trips' two-year span.
FRESHNESS_AS_OF = "2021-01-01 00:00:00"


def _staged_table(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Staged trips of one service, written once so every check reads the same files.

    The checks make two passes over a staged table (row checks and trip id
    uniqueness); reading a written table twice is cheaper than deduplicating
    the raw trips twice.
    """
    stage = green_staged if service == "green" else yellow_staged
    return materialize(stage(spark, folder), f"{run_folder(spark, 'staged_trips')}/stg_{service}_tripdata")


def green_trip_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of staged green trips."""
    configure(spark)
    green = _staged_table(spark, folder, "green")
    return trip_checks.green_trip_checks(green, read_table(spark, folder, "taxi_zones"))


def yellow_trip_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of staged yellow trips."""
    configure(spark)
    yellow = _staged_table(spark, folder, "yellow")
    return trip_checks.yellow_trip_checks(yellow, read_table(spark, folder, "taxi_zones"))


def revenue_mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The not-NULL total check of the monthly revenue mart."""
    configure(spark)
    return trip_checks.revenue_mart_checks(marts.monthly_zone_revenue(fact_table(spark, folder)))


def trip_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip check in one report, over staged trips written once."""
    configure(spark)
    green = _staged_table(spark, folder, "green")
    yellow = _staged_table(spark, folder, "yellow")
    zones = read_table(spark, folder, "taxi_zones")
    fact = trips.trip_fact(green, yellow, trips.zone_dimension(zones))
    return trip_checks.trip_check_report(
        trip_checks.green_trip_checks(green, zones),
        trip_checks.yellow_trip_checks(yellow, zones),
        trip_checks.revenue_mart_checks(marts.monthly_zone_revenue(fact)),
    )


def negative_fare_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact rows with a negative fare."""
    configure(spark)
    return trip_checks.negative_fare_rows(fact_table(spark, folder))


def nonpositive_distance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact rows with zero or negative distance."""
    configure(spark)
    return trip_checks.nonpositive_distance_rows(fact_table(spark, folder))


def same_location_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact rows that start and end in one location."""
    configure(spark)
    return trip_checks.same_location_rows(fact_table(spark, folder))


def trip_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the newest row of each raw trip table against the start of 2021."""
    configure(spark)
    sources = {name: read_table(spark, folder, name) for name in trip_checks.SOURCE_PICKUP_COLUMNS}
    return trip_checks.source_freshness(sources, FRESHNESS_AS_OF)

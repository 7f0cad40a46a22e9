"""Named trip warehouse queries over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
and returns a DataFrame. Queries whose purpose is a table write it to a new
folder under the session's shared folder and return a scan of what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.config import configure, run_folder
from meterline.plans import marts, reconciliation, summaries, trips
from meterline.sources.raw import read_table
from meterline.sources.tables import materialize


def green_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of the staged green trips of ``folder``, not written."""
    return trips.stage_green_trips(read_table(spark, folder, "green_tripdata"))


def yellow_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of the staged yellow trips of ``folder``, not written."""
    return trips.stage_yellow_trips(read_table(spark, folder, "yellow_tripdata"))


def zones_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of the zone dimension of ``folder``, not written."""
    return trips.zone_dimension(read_table(spark, folder, "taxi_zones"))


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of the trip fact of ``folder``, not written."""
    return trips.trip_fact(green_staged(spark, folder), yellow_staged(spark, folder), zones_dimension(spark, folder))


def fhv_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of the for-hire trip fact of ``folder``, not written."""
    staged = trips.stage_fhv_trips(read_table(spark, folder, "fhv_tripdata"))
    return trips.fhv_trip_fact(staged, zones_dimension(spark, folder))


def stage_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips."""
    configure(spark)
    return green_staged(spark, folder)


def stage_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips."""
    configure(spark)
    return yellow_staged(spark, folder)


def stage_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips that name a dispatching base."""
    configure(spark)
    return trips.stage_fhv_trips(read_table(spark, folder, "fhv_tripdata"))


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension, written as a table."""
    configure(spark)
    return materialize(zones_dimension(spark, folder), f"{run_folder(spark, 'zone_dimension')}/dim_zones")


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact, written as a table."""
    configure(spark)
    return materialize(fact_table(spark, folder), f"{run_folder(spark, 'trip_fact')}/fact_trips")


def fhv_trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The for-hire trip fact, written as a table."""
    configure(spark)
    return materialize(fhv_fact_table(spark, folder), f"{run_folder(spark, 'fhv_trip_fact')}/dim_fhv_trips")


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact rows with positive fare and distance and an accepted label."""
    configure(spark)
    return trips.valid_trips(fact_table(spark, folder))


def recent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact rows picked up on or after 2020-11-20."""
    configure(spark)
    return trips.recent_trips(fact_table(spark, folder))


def monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per pickup zone and service, written as a table."""
    configure(spark)
    mart = marts.monthly_zone_revenue(fact_table(spark, folder))
    return materialize(mart, f"{run_folder(spark, 'monthly_zone_revenue')}/dm_monthly_zone_revenue")


def quarterly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the 2020 quarters against four quarters earlier."""
    configure(spark)
    return marts.quarterly_revenue_growth(fact_table(spark, folder))


def quarterly_revenue_growth_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the 2020 quarters against the same quarters of 2019."""
    configure(spark)
    return marts.quarterly_revenue_growth_calendar(fact_table(spark, folder))


def monthly_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fare percentiles per service for April 2020."""
    configure(spark)
    return marts.monthly_fare_percentiles(green_staged(spark, folder), yellow_staged(spark, folder))


def approx_monthly_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare percentiles per service and month."""
    configure(spark)
    return marts.approx_monthly_fare_percentiles(green_staged(spark, folder), yellow_staged(spark, folder))


# Pickup zones of the bundled lookup that the travel-time ranking reports on.
RANKING_ZONES = ("Kestrel Junction", "Airfield Terminal", "Tern/Gull/Heron Islands")


def fhv_travel_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Second-slowest destination of three pickup zones, November 2019."""
    configure(spark)
    return marts.fhv_travel_time_ranking(fhv_fact_table(spark, folder), "2019-11", RANKING_ZONES)


def approx_fhv_travel_time_p90(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p90 for-hire travel time per month and location pair."""
    configure(spark)
    return marts.approx_fhv_travel_time_p90(fhv_fact_table(spark, folder))


def trip_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip fact and account for every raw trip: kept, or set aside for a reason."""
    configure(spark)
    green, yellow = (read_table(spark, folder, name) for name in ("green_tripdata", "yellow_tripdata"))
    path = run_folder(spark, "trip_load_reconciliation")
    return reconciliation.load_reconciled(green, yellow, zones_dimension(spark, folder), path)


def trip_period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per service and day, and answer weeks, months, quarters and years from them."""
    configure(spark)
    path = f"{run_folder(spark, 'trip_period_summaries')}/trip_days"
    summaries.store_summaries(summaries.summarise_days(green_staged(spark, folder), yellow_staged(spark, folder)), path)
    return summaries.period_summaries(spark, path)

"""Named ad-hoc questions and table-layout jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import configure, run_folder, table_folder
from meterline.plans import analyses
from meterline.sources.files import write_partitioned_clustered, write_repartitioned
from meterline.sources.raw import read_table, table_path
from meterline.sources.tables import external_table, managed_table

# Day the batch questions ask about, inside the trips' span.
QUESTION_DAY = "2019-10-15"

# Inclusive dropoff dates of the vendor question.
VENDOR_RANGE = ("2020-03-01", "2020-03-15")


def _yellow(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yellow_tripdata")


def trips_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips picked up on 2019-10-15."""
    configure(spark)
    return analyses.trips_on_day(_yellow(spark, folder), QUESTION_DAY)


def longest_trip_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Longest yellow trip in hours."""
    configure(spark)
    return analyses.longest_trip_hours(_yellow(spark, folder))


def pickup_zone_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips per pickup zone name, rarest first."""
    configure(spark)
    return analyses.pickup_zone_frequency(_yellow(spark, folder), read_table(spark, folder, "taxi_zones"))


def pickup_zone_frequency_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips per pickup zone name, rarest first, through Spark SQL and a right join."""
    configure(spark)
    return analyses.pickup_zone_frequency_sql(_yellow(spark, folder), read_table(spark, folder, "taxi_zones"))


def zero_fare_count(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    configure(spark)
    return analyses.zero_fare_count(_yellow(spark, folder))


def distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct pickup locations of yellow trips."""
    configure(spark)
    return analyses.distinct_pickup_locations(_yellow(spark, folder))


def approx_distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct pickup locations and vendor-pickup keys."""
    configure(spark)
    return analyses.approx_distinct_pickup_locations(_yellow(spark, folder))


def same_zone_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips that start and end in one location, per location."""
    configure(spark)
    return analyses.same_zone_trip_counts(read_table(spark, folder, "green_tripdata"))


def vendors_in_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendors with a dropoff in 1-15 March 2020, read from a day-partitioned copy.

    The copy is registered as a partitioned table, so the read touches only
    the fifteen day folders; the plain-table answer is the same.
    """
    configure(spark)
    copy = write_partitioned_clustered(
        _yellow(spark, folder),
        f"{run_folder(spark, 'vendors_in_date_range')}/yellow_by_day",
        "tpep_dropoff_datetime",
        ["VendorID"],
        table="yellow_tripdata_by_day",
    )
    return analyses.vendors_in_day_partitions(copy, *VENDOR_RANGE)


def vendors_in_date_range_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendors with a dropoff in 1-15 March 2020, from the plain table."""
    configure(spark)
    return analyses.vendors_in_date_range(_yellow(spark, folder), *VENDOR_RANGE)


def partitioned_clustered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips written partitioned by dropoff day, clustered by vendor, read back."""
    configure(spark)
    copy = write_partitioned_clustered(
        _yellow(spark, folder),
        f"{run_folder(spark, 'partitioned_clustered_trips')}/yellow_by_day",
        "tpep_dropoff_datetime",
        ["VendorID"],
        table="yellow_tripdata_partitioned",
    )
    return copy.select(
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        "total_amount",
        "day",
    )


def repartitioned_trip_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips rewritten as four even Parquet files, read back."""
    configure(spark)
    copy = write_repartitioned(
        read_table(spark, folder, "green_tripdata"),
        table_folder(spark, "repartitioned_green_trips"),
        4,
        mode="overwrite",
    )
    return copy.select(
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        "total_amount",
    )


def taxi_batch_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Copy yellow trips into four files, then answer the three batch questions from the copy."""
    configure(spark)
    copy = write_repartitioned(
        _yellow(spark, folder), table_folder(spark, "repartitioned_yellow_trips"), 4, mode="overwrite"
    )
    return analyses.batch_questions(copy, read_table(spark, folder, "taxi_zones"), QUESTION_DAY)


def external_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the yellow trip files as a table in place and count its rows."""
    configure(spark)
    table = external_table(spark, "yellow_tripdata_external", table_path(folder, "yellow_tripdata"))
    return table.agg(F.count("*").alias("row_count"))


def native_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the yellow trips into a catalog table, replacing an earlier copy."""
    configure(spark)
    path = table_folder(spark, "yellow_tripdata_native")
    return managed_table(_yellow(spark, folder), "yellow_tripdata_native", path, mode="overwrite")

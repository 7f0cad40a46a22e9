"""Raw tables as the warehouse receives them: one Parquet file set per table.

``read_table`` is a plain Parquet scan, so filters and column selections made
later reach the file reader (pushed filters, pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw tables this warehouse reads, by name.
TRIP_TABLES = ("green_tripdata", "yellow_tripdata", "fhv_tripdata", "taxi_zones")
SHOP_TABLES = ("shop_customers", "shop_orders", "shop_payments")
TOPIC_TABLES = ("trip_messages", "ride_pages")

# One record of the trip topic, as a broker hands it over.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


# Declared schema of raw green trips, in file order.
GREEN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read one Parquet path or several as one table."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)

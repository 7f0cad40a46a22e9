"""Rides from the paged ride API: pages to flat, typed, snake-cased rows.

Every page body is a JSON array of ride objects; each object becomes one row.
Names are snake-cased and times parsed from either of the API's two text forms.
The columns are the same for every batch, whatever fields its rides have.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import minute_boundaries

# Columns of the rides table: the API's fields and their types, in its documented
# order. Rate_Code and store_and_forward are never filled and not kept.
RIDE_FIELDS = (
    ("vendor_name", T.StringType()),
    ("Trip_Pickup_DateTime", T.StringType()),
    ("Trip_Dropoff_DateTime", T.StringType()),
    ("Passenger_Count", T.LongType()),
    ("Trip_Distance", T.DoubleType()),
    ("Start_Lon", T.DoubleType()),
    ("Start_Lat", T.DoubleType()),
    ("End_Lon", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("Payment_Type", T.StringType()),
    ("Fare_Amt", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("Tip_Amt", T.DoubleType()),
    ("Tolls_Amt", T.DoubleType()),
    ("Total_Amt", T.DoubleType()),
)
RIDE_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in RIDE_FIELDS]))

# Text forms of ride times: plain, and ISO with 'T' and 'Z'.
RIDE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")
RIDE_TIME_FIELDS = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"_+", "_", spaced).lower()


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their ride objects; a body that is no JSON array fails the job.

    An empty array has no rides. Where a listing ends is up to whoever fetches
    it, so a table may hold the pages of many listings.
    """
    rides = F.from_json(F.col("body"), RIDE_SCHEMA)
    broken = F.raise_error(F.format_string("page %s is not a JSON array of rides", F.col("page_no")))
    return pages.withColumn("_rides", F.when(F.col("body").isNull() | rides.isNotNull(), rides).otherwise(broken))


def parse_ride_time(text):
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in RIDE_TIME_FORMATS])


def numbered_rides(pages: DataFrame) -> DataFrame:
    """The rides of ``flatten_rides``, each with its ``page`` and its place ``ride_no`` there, from 1."""
    rides = parsed_pages(pages).select(F.col("page_no").alias("page"), F.posexplode("_rides").alias("place", "ride"))
    columns = []
    for name, _ in RIDE_FIELDS:
        value = F.col(f"ride.{name}")
        if name in RIDE_TIME_FIELDS:
            value = parse_ride_time(value)
        columns.append(value.alias(snake_case(name)))
    return rides.select(F.col("page").cast("long"), (F.col("place") + 1).alias("ride_no"), *columns)


def flatten_rides(pages: DataFrame) -> DataFrame:
    """One row per ride object of the pages, with snake-cased names and typed times."""
    return numbered_rides(pages).drop("page", "ride_no")


def average_ride_minutes(rides: DataFrame) -> DataFrame:
    """Mean minute boundaries crossed per ride, over rides with both times."""
    minutes = minute_boundaries(F.col("trip_pickup_date_time"), F.col("trip_dropoff_date_time"))
    return rides.agg(F.avg(minutes).alias("avg_minutes"))


def ingest_rides(pages: DataFrame, table_path: str) -> DataFrame:
    """Flatten pages into rides, append them to the rides table at ``table_path``; return the table.

    ``pages`` is either the stored pages table or the live API read through
    ``meterline.sources.paged_api.read_pages``; both have ``page_no`` and ``body``.
    """
    flatten_rides(pages).write.mode("append").parquet(table_path)
    return pages.sparkSession.read.parquet(table_path)

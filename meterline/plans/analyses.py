"""Ad-hoc questions over raw trips: counts, extremes and frequencies.

Each answer is a global or grouped aggregate whose filters are written as
plain column comparisons, so they reach the Parquet scan as pushed filters
and only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import duration_hours
from meterline.operators.relational import bounded_broadcast

# Relative standard deviation asked of the distinct-count sketches: 4096
# registers, so a 5% error bound is about three standard errors.
DISTINCT_RSD = 0.01


def day_range(day: str):
    """[start, end) instants of one UTC calendar day."""
    start = F.to_timestamp(F.lit(day))
    return start, F.timestamp_add("DAY", F.lit(1), start)


def trips_on_day(raw: DataFrame, day: str, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Number of trips picked up on ``day`` (UTC)."""
    start, end = day_range(day)
    return raw.where((F.col(pickup) >= start) & (F.col(pickup) < end)).agg(
        F.count("*").alias("trips")
    )


def longest_trip_hours(raw: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """The longest dropoff-minus-pickup in fractional hours, no outlier filter."""
    return raw.agg(F.max(duration_hours(F.col(pickup), F.col(dropoff))).alias("max_hours"))


def zone_names(raw: DataFrame, lookup: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Trips with the zone name of ``key``; NULL when the id is NULL or unmatched."""
    names = bounded_broadcast(lookup.select(F.col("LocationID").alias("_zone_id"), F.col("Zone").alias("zone")))
    return raw.join(names, raw[key] == names["_zone_id"], "left")


def pickup_zone_frequency(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per pickup zone name, rarest first; unknown zones form one NULL group."""
    return (
        zone_names(raw, lookup)
        .groupBy("zone")
        .agg(F.count("*").alias("trips"))
        .orderBy(F.col("trips").asc(), F.col("zone").asc_nulls_first())
    )


def zero_fare_count(raw: DataFrame) -> DataFrame:
    """Number of trips whose fare is exactly zero (negative zero included)."""
    return raw.where(F.col("fare_amount") == 0).agg(F.count("*").alias("zero_fares"))


def distinct_pickup_locations(raw: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup locations."""
    return raw.agg(F.count_distinct("PULocationID").alias("pickup_locations"))


def approx_distinct_pickup_locations(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch estimates of distinct pickup locations and vendor-pickup keys.

    HyperLogLog++ sketches merge across tasks, so the cost is one pass with
    a fixed-size state per task, however many distinct keys there are.
    """
    pair = F.when(
        F.col("VendorID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull(),
        F.struct("VendorID", "tpep_pickup_datetime"),
    )
    return raw.agg(
        F.approx_count_distinct("PULocationID", rsd).alias("pickup_locations"),
        F.approx_count_distinct(pair, rsd).alias("vendor_pickup_keys"),
    )


def same_zone_trip_counts(raw: DataFrame) -> DataFrame:
    """Trips starting and ending in one location, per location, most frequent first."""
    return (
        raw.where(F.col("PULocationID") == F.col("DOLocationID"))
        .groupBy("PULocationID")
        .agg(F.count("*").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    )


def vendors_in_date_range(raw: DataFrame, lo: str, hi: str,
                          dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendors with a dropoff between two UTC dates inclusive."""
    start = F.to_timestamp(F.lit(lo))
    end = F.timestamp_add("DAY", F.lit(1), F.to_timestamp(F.lit(hi)))
    return raw.where((F.col(dropoff) >= start) & (F.col(dropoff) < end)).select("VendorID").distinct()


def vendors_in_day_partitions(partitioned: DataFrame, lo: str, hi: str) -> DataFrame:
    """The same question on a table partitioned by ``day``: only those partitions are read."""
    return (
        partitioned.where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .select("VendorID")
        .distinct()
    )


def rarest_zone(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The pickup zone name with the fewest trips; ties go to the first name, NULL first."""
    return pickup_zone_frequency(raw, lookup).limit(1)


def batch_questions(raw: DataFrame, lookup: DataFrame, day: str,
                    pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Trips on one day, the longest trip in hours and the rarest pickup zone, as one row.

    The first two answers share one pass over the trips; the rarest zone is
    a scalar subquery over the zone frequencies.
    """
    start, end = day_range(day)
    rarest = rarest_zone(raw, lookup).select(F.struct("zone", "trips")).scalar()
    return raw.agg(
        F.count_if((F.col(pickup) >= start) & (F.col(pickup) < end)).alias("trips_on_day"),
        F.max(duration_hours(F.col(pickup), F.col(dropoff))).alias("max_hours"),
    ).select(
        "trips_on_day",
        "max_hours",
        rarest["zone"].alias("rarest_zone"),
        rarest["trips"].alias("rarest_zone_trips"),
    )


# The zone-frequency question in Spark SQL over session views: zones RIGHT JOIN
# trips keeps every trip, and the lookup id may arrive as text, so it is
# converted with try_cast (a bad id matches nothing instead of failing the query).
PICKUP_ZONE_FREQUENCY_SPARK_SQL = """
SELECT z.Zone AS zone, count(*) AS trips
FROM {zones} z RIGHT JOIN {trips} t ON try_cast(z.LocationID AS INT) = t.PULocationID
GROUP BY z.Zone
ORDER BY trips ASC, zone ASC NULLS FIRST
"""


def pickup_zone_frequency_sql(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """``pickup_zone_frequency`` through Spark SQL with a right join; the same rows."""
    spark = raw.sparkSession
    raw.createOrReplaceTempView("trips_for_zone_frequency")
    lookup.createOrReplaceTempView("zones_for_zone_frequency")
    return spark.sql(
        PICKUP_ZONE_FREQUENCY_SPARK_SQL.format(trips="trips_for_zone_frequency", zones="zones_for_zone_frequency")
    )

"""Trip staging, the zone dimension and the two trip facts.

Raw green and yellow trips are cleaned into one staged shape: rows without a
vendor are dropped, one row survives per vendor and pickup time, amounts
become exact decimals and every trip gets a stable id. The trip fact unions
both services and enriches each end of a trip with its zone; the for-hire
fact does the same for for-hire trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import MONEY, payment_type_label, to_money, trip_id
from meterline.operators.relational import (
    bounded_broadcast,
    first_per_key,
    join_dimension_roles,
    union_tagged,
)

# Money columns of the staged trip, in output order.
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

STAGED_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *MONEY_COLUMNS,
    "payment_type",
    "payment_type_description",
)

FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    *STAGED_COLUMNS[5:],
)

FHV_FACT_COLUMNS = (
    "dispatching_base_num",
    "year",
    "month",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "pickup_borough",
    "pickup_zone",
    "dolocationid",
    "dropoff_borough",
    "dropoff_zone",
    "sr_flag",
    "affiliated_base_number",
)

# Borough text that marks a zone as unknown.
UNKNOWN_BOROUGH = "Unknown"


def survivor_order(raw: DataFrame, pickup: str, dropoff: str) -> list[Column]:
    """Total order that picks the surviving row among trips sharing a key.

    Earliest dropoff, then pickup and dropoff location and total amount, then
    every other column in table order; ascending with NULLs last throughout.
    """
    first = [dropoff, "PULocationID", "DOLocationID", "total_amount"]
    lowered = {c.lower() for c in first + ["VendorID", pickup]}
    rest = [c for c in raw.columns if c.lower() not in lowered]
    return [F.col(c).asc_nulls_last() for c in first + rest]


def surviving_trips(raw: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """The raw trips that staging keeps: with a vendor, and one per vendor and pickup time.

    There are few vendors, so the key begins with the pickup time: sorting then
    tells most trips apart by the first column alone.
    """
    kept = raw.where(F.col("VendorID").isNotNull())
    return first_per_key(kept, [pickup, "VendorID"], survivor_order(raw, pickup, dropoff))


def _stage_trips(raw: DataFrame, pickup: str, dropoff: str,
                 trip_type: Column, ehail_fee: Column, extra: Sequence[Column]) -> DataFrame:
    survivors = surviving_trips(raw, pickup, dropoff)
    money = {c: to_money(F.col(c)) for c in MONEY_COLUMNS if c != "ehail_fee"}
    money["ehail_fee"] = ehail_fee
    return survivors.select(
        trip_id(F.col("VendorID"), F.col(pickup)).alias("tripid"),
        F.col("VendorID").cast("long").alias("vendorid"),
        F.col("RatecodeID").cast("long").alias("ratecodeid"),
        F.col("PULocationID").cast("long").alias("pickup_locationid"),
        F.col("DOLocationID").cast("long").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        to_money(F.col("trip_distance")).alias("trip_distance"),
        trip_type.cast("long").alias("trip_type"),
        *[money[c].alias(c) for c in MONEY_COLUMNS],
        F.coalesce(F.col("payment_type").cast("long"), F.lit(0).cast("long")).alias("payment_type"),
        payment_type_label(F.col("payment_type")).alias("payment_type_description"),
        *extra,
    )


def stage_green_trips(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Staged green trips: typed, one row per vendor and pickup time.

    ``extra`` names further columns of the raw trips to carry along.
    """
    return _stage_trips(
        raw,
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        trip_type=F.col("trip_type"),
        ehail_fee=to_money(F.col("ehail_fee")),
        extra=extra,
    )


def stage_yellow_trips(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Staged yellow trips: green's shape, street-hail trip type, no e-hail fee."""
    return _stage_trips(
        raw,
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        trip_type=F.lit(1),
        ehail_fee=F.lit(0).cast(MONEY),
        extra=extra,
    )


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """For-hire trips that name a dispatching base, all columns as given.

    Nothing is deduplicated, trimmed or cast; names are lower-cased.
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        *[F.col(c).alias(c.lower()) for c in raw.columns]
    )


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Every lookup zone, with service zone 'Boro' spelled 'Green'."""
    return lookup.select(
        F.col("LocationID").cast("long").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is known: neither NULL nor 'Unknown'.

    Small by construction (one row per zone), so it is broadcast after a size
    check and the trip side never shuffles for the zone joins.
    """
    known = zones.where(
        F.col("borough").isNotNull() & (F.col("borough") != F.lit(UNKNOWN_BOROUGH))
    ).select("locationid", "borough", "zone")
    return bounded_broadcast(known)


def enrich_zones(trips: DataFrame, zones: DataFrame, pickup_key: str, dropoff_key: str) -> DataFrame:
    """Inner-join both ends of each trip to known zones."""
    return join_dimension_roles(
        trips,
        known_zones(zones),
        "locationid",
        roles={"pickup": pickup_key, "dropoff": dropoff_key},
        columns={"borough": "borough", "zone": "zone"},
    )


def trip_fact(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow trips tagged by service, both ends in a known zone."""
    trips = union_tagged({"Green": green_staged, "Yellow": yellow_staged})
    return enrich_zones(trips, zones, "pickup_locationid", "dropoff_locationid").select(*FACT_COLUMNS)


def fhv_trip_fact(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips with both ends in a known zone, plus pickup year and month."""
    dated = fhv_staged.withColumns(
        {
            "year": F.year("pickup_datetime").cast("long"),
            "month": F.month("pickup_datetime").cast("long"),
        }
    )
    return enrich_zones(dated, zones, "pulocationid", "dolocationid").select(*FHV_FACT_COLUMNS)


def valid_trips(fact: DataFrame, labels: tuple[str, ...] = ("Credit Card", "Cash")) -> DataFrame:
    """Trips with positive fare and distance and a listed payment label.

    Labels compare exactly; the staged card label is 'Credit card', so the
    default list keeps cash trips only.
    """
    return fact.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(list(labels))
    ).select(
        "tripid",
        "service_type",
        "pickup_locationid",
        "dropoff_locationid",
        "pickup_datetime",
        "fare_amount",
        "trip_distance",
        "total_amount",
        "payment_type_description",
    )


def recent_trips(fact: DataFrame, anchor: str = "2020-12-20", days_back: int = 30) -> DataFrame:
    """Trips picked up on or after ``anchor`` minus ``days_back`` days, no upper bound.

    The bound is compared as a timestamp so the filter reaches the scan.
    """
    start = F.date_sub(F.lit(anchor).cast("date"), days_back).cast("timestamp")
    return fact.where(F.col("pickup_datetime") >= start).select(
        "tripid", "service_type", "pickup_datetime", "pickup_zone", "total_amount"
    )

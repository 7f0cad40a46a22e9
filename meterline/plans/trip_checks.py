"""Declared data checks of the trip warehouse and their combined report.

Staged trips are checked for a present, unique trip id, location ids found in
the zone lookup and accepted payment types. The revenue mart must always
carry a total. Failing-row checks on the trip fact list negative fares,
non-positive distances and trips that start and end in one location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.checks import CheckReport, failing_predicate, failing_unique
from meterline.operators.relational import bounded_broadcast

# Payment type codes the staged trips accept.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def staged_trip_checks(staged: DataFrame, zones: DataFrame, dropoff_severity: str = "warn") -> DataFrame:
    """Failure counts of the staged-trip checks, with severity and status.

    The zone lookups run as one fused aggregate over a broadcast left join of
    the lookup ids; uniqueness of the trip id is one grouped pass.
    """
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone_id")).distinct(), bounded_by=zones)
    pu = ids.select(F.col("_zone_id").alias("_pu_zone"))
    do = ids.select(F.col("_zone_id").alias("_do_zone"))
    flagged = (
        staged.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
        .join(pu, F.col("pickup_locationid") == F.col("_pu_zone"), "left")
        .join(do, F.col("dropoff_locationid") == F.col("_do_zone"), "left")
    )
    report = CheckReport()
    report.row_check("tripid_not_null", flagged, F.col("tripid").isNull(), "warn")
    report.frame_check("tripid_unique", failing_unique(staged, "tripid"), "warn")
    report.row_check(
        "pickup_locationid_in_zones",
        flagged,
        F.col("pickup_locationid").isNotNull() & F.col("_pu_zone").isNull(),
        "warn",
    )
    report.row_check(
        "dropoff_locationid_in_zones",
        flagged,
        F.col("dropoff_locationid").isNotNull() & F.col("_do_zone").isNull(),
        dropoff_severity,
    )
    report.distinct_check(
        "payment_type_accepted",
        flagged,
        "payment_type",
        ~F.col("payment_type").isin(list(ACCEPTED_PAYMENT_TYPES)),
        "warn",
    )
    return report.report()


def green_trip_checks(staged_green: DataFrame, zones: DataFrame) -> DataFrame:
    """Checks of staged green trips; an unknown dropoff zone is an error."""
    return staged_trip_checks(staged_green, zones, dropoff_severity="error")


def yellow_trip_checks(staged_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Checks of staged yellow trips; every failure is a warning."""
    return staged_trip_checks(staged_yellow, zones, dropoff_severity="warn")


def revenue_mart_checks(revenue: DataFrame) -> DataFrame:
    """Every monthly revenue row must carry a total amount; a NULL is an error."""
    report = CheckReport()
    report.row_check(
        "revenue_monthly_total_amount_not_null",
        revenue,
        F.col("revenue_monthly_total_amount").isNull(),
        "error",
    )
    return report.report()


def trip_check_report(green: DataFrame, yellow: DataFrame, revenue: DataFrame) -> DataFrame:
    """All trip check reports in one, labelled by the model they check."""
    parts = {
        "stage_green_trips": green,
        "stage_yellow_trips": yellow,
        "monthly_zone_revenue": revenue,
    }
    out = None
    for model, report in parts.items():
        labelled = report.select(F.lit(model).alias("model"), *report.columns)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def negative_fare_rows(fact: DataFrame) -> DataFrame:
    """Trip-fact rows with a negative fare."""
    return failing_predicate(fact, F.col("fare_amount") < 0).select(
        "service_type", "tripid", "fare_amount"
    )


def nonpositive_distance_rows(fact: DataFrame) -> DataFrame:
    """Trip-fact rows whose distance is zero or negative."""
    return failing_predicate(fact, F.col("trip_distance") <= 0).select(
        "service_type", "tripid", "trip_distance"
    )


def same_location_rows(fact: DataFrame) -> DataFrame:
    """Trip-fact rows that start and end in the same location."""
    return failing_predicate(fact, F.col("pickup_locationid") == F.col("dropoff_locationid")).select(
        "service_type", "tripid", "pickup_locationid"
    )


# Pickup-time column of each raw trip table.
SOURCE_PICKUP_COLUMNS = {
    "green_tripdata": "lpep_pickup_datetime",
    "yellow_tripdata": "tpep_pickup_datetime",
    "fhv_tripdata": "pickup_datetime",
}


def source_freshness(
    sources: dict[str, DataFrame], as_of: str, max_age_seconds: int = 6 * 3600, warn_age_seconds: int | None = None
) -> DataFrame:
    """Age of the newest row of each raw table against ``as_of``.

    'error' when the newest row is older than ``max_age_seconds`` or missing, else
    'warn' when it is older than ``warn_age_seconds``, if given, else 'pass'. Clocks in the future give a negative age.
    """
    reference = F.to_timestamp(F.lit(as_of))
    out = None
    for name, df in sources.items():
        newest = df.agg(F.max(SOURCE_PICKUP_COLUMNS[name]).alias("newest")).select(
            F.lit(name).alias("source"),
            "newest",
            F.timestamp_diff("SECOND", F.col("newest"), reference).alias("age_seconds"),
        )
        out = newest if out is None else out.unionByName(newest)
    age = F.col("age_seconds")
    warns = F.lit(False) if warn_age_seconds is None else age > warn_age_seconds
    status = F.when(age.isNull() | (age > max_age_seconds), "error").when(warns, "warn").otherwise("pass")
    return out.withColumn("status", status)

"""Marts over the trip facts: revenue, growth, fare percentiles, travel times.

Every mart is one grouped aggregate with a map-side partial step, so a hot
zone or service is reduced inside each task before the shuffle; windows run
only over the aggregated rows (a handful per service), never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    MONEY,
    duration_seconds,
    percent_change,
    year_month_label,
    year_quarter_label,
)
from meterline.operators.percentiles import approx_percentiles, exact_percentiles
from meterline.operators.relational import nth_per_group, number_rows, union_tagged

REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}

# Fractions and names of the fare percentiles.
FARE_FRACTIONS = (0.97, 0.95, 0.90)
FARE_NAMES = ("p97", "p95", "p90")

# Pickup zones the travel-time ranking looks at by default.
DEFAULT_RANKING_ZONES = ("Newark Airport", "SoHo", "Yorkville East")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Zones sharing a name form one group. Sums are exact decimals; NULL when
    every value is NULL. The trip count skips NULL ids.
    """
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(src).cast(MONEY).alias(name) for name, src in REVENUE_SUMS.items()],
        F.count("tripid").alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per service and ``year-quarter`` label, with year and quarter."""
    pickup = F.col("pickup_datetime")
    return fact.groupBy(
        "service_type",
        F.year(pickup).alias("year"),
        F.quarter(pickup).alias("quarter"),
        year_quarter_label(pickup).alias("year_quarter"),
    ).agg(F.sum("total_amount").cast(MONEY).alias("revenue"))


def _rank_growth(df: DataFrame) -> DataFrame:
    return number_rows(
        df,
        ["service_type"],
        [F.col("yoy").desc_nulls_last(), F.col("year_quarter").asc()],
    ).withColumn("rn", F.col("rn").cast("int"))


def quarterly_revenue_growth(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Year-over-year growth of the given year's quarters, ranked per service.

    Last year's revenue is the revenue four rows earlier in year-quarter text
    order within the service, so a missing quarter shifts the comparison.
    """
    revenue = quarterly_revenue(fact)
    w = Window.partitionBy("service_type").orderBy("year_quarter")
    growth = revenue.withColumn("last_revenue", F.lag("revenue", 4).over(w)).where(
        F.col("year") == year
    ).select(
        "service_type",
        "year_quarter",
        percent_change(F.col("revenue"), F.col("last_revenue")).alias("yoy"),
    )
    return _rank_growth(growth)


def quarterly_revenue_growth_calendar(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Growth of each quarter of ``year`` against the same quarter a year earlier."""
    revenue = quarterly_revenue(fact)
    current = revenue.where(F.col("year") == year).alias("cur")
    previous = revenue.where(F.col("year") == year - 1).alias("prev")
    joined = current.join(
        previous,
        (F.col("cur.service_type") == F.col("prev.service_type"))
        & (F.col("cur.quarter") == F.col("prev.quarter")),
        "left",
    ).select(
        F.col("cur.service_type").alias("service_type"),
        F.col("cur.year_quarter").alias("year_quarter"),
        F.col("cur.revenue").alias("current_revenue"),
        F.col("prev.revenue").alias("last_year_revenue"),
    ).withColumn("yoy", percent_change(F.col("current_revenue"), F.col("last_year_revenue")))
    return _rank_growth(joined)


def fare_qualifies(validate_cash: bool = False):
    """Row filter of the fare percentiles.

    Card trips need a positive fare and distance; every cash trip counts,
    even with a negative fare, unless ``validate_cash`` applies the bounds to
    cash trips as well.
    """
    positive = (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
    card = positive & (F.col("payment_type") == 1)
    cash = F.col("payment_type") == 2
    return card | ((positive & cash) if validate_cash else cash)


def _staged_union(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    cols = ["pickup_datetime", "fare_amount", "trip_distance", "payment_type"]
    return union_tagged({"Green": green_staged.select(*cols), "Yellow": yellow_staged.select(*cols)})


def monthly_fare_percentiles(
    green_staged: DataFrame,
    yellow_staged: DataFrame,
    month: str = "2020-04",
    validate_cash: bool = False,
) -> DataFrame:
    """Max and exact p97, p95, p90 fare per service for one ``yyyy-MM`` month.

    Reads the staged trips, not the zone-filtered fact, so trips in unknown
    zones count. The month is applied as a pickup time range first so the
    filter reaches the scan.
    """
    start = F.to_timestamp(F.lit(month + "-01"))
    trips = _staged_union(green_staged, yellow_staged).where(
        (F.col("pickup_datetime") >= start)
        & (F.col("pickup_datetime") < F.add_months(start, 1).cast("timestamp"))
        & fare_qualifies(validate_cash)
    )
    return exact_percentiles(
        trips,
        ["service_type"],
        "fare_amount",
        FARE_FRACTIONS,
        FARE_NAMES,
        extra=[F.max("fare_amount").cast("double").alias("max_fare")],
    )


def approx_monthly_fare_percentiles(
    green_staged: DataFrame,
    yellow_staged: DataFrame,
    validate_cash: bool = False,
) -> DataFrame:
    """Max and approximate p97, p95, p90 fare per service and month, all months."""
    trips = _staged_union(green_staged, yellow_staged).where(fare_qualifies(validate_cash))
    trips = trips.withColumn("year_month", year_month_label(F.col("pickup_datetime")))
    trips = trips.withColumn("fare", F.col("fare_amount").cast("double"))
    return approx_percentiles(
        trips,
        ["service_type", "year_month"],
        "fare",
        FARE_FRACTIONS,
        FARE_NAMES,
        extra=[F.max("fare").alias("max_fare")],
    )


def _month_durations(fhv_fact: DataFrame, month: str | None) -> DataFrame:
    trips = fhv_fact
    if month is not None:
        start = F.to_timestamp(F.lit(month + "-01"))
        trips = trips.where(
            (F.col("pickup_datetime") >= start)
            & (F.col("pickup_datetime") < F.add_months(start, 1).cast("timestamp"))
        )
    return trips.withColumn(
        "duration", duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    ).where(F.col("duration").isNotNull())


def fhv_travel_time_ranking(
    fhv_fact: DataFrame,
    month: str = "2019-11",
    zones: tuple[str, ...] = DEFAULT_RANKING_ZONES,
    n: int = 2,
) -> DataFrame:
    """For each chosen pickup zone, the destination with the n-th longest p90 time.

    p90 is exact, per pickup and dropoff location id. Distinct (pickup zone,
    dropoff zone, p90) rows are ranked per pickup zone by p90 descending,
    dropoff zone ascending.
    """
    trips = _month_durations(fhv_fact, month).where(F.col("pickup_zone").isin(list(zones)))
    p90 = exact_percentiles(
        trips,
        ["pulocationid", "dolocationid", "pickup_zone", "dropoff_zone"],
        "duration",
        [0.9],
        ["p90"],
    )
    distinct = p90.select("pickup_zone", "dropoff_zone", "p90").distinct()
    return nth_per_group(
        distinct,
        ["pickup_zone"],
        [F.col("p90").desc(), F.col("dropoff_zone").asc_nulls_first()],
        n,
    )


def approx_fhv_travel_time_p90(fhv_fact: DataFrame) -> DataFrame:
    """Approximate p90 travel time and trip count per month and location pair."""
    trips = _month_durations(fhv_fact, None).withColumn(
        "year_month", year_month_label(F.col("pickup_datetime"))
    )
    return approx_percentiles(
        trips,
        ["year_month", "pulocationid", "dolocationid"],
        "duration",
        [0.9],
        ["p90"],
        extra=[F.count("*").alias("trips")],
    )

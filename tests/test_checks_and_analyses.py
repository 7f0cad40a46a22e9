"""Trip checks and ad-hoc questions against their reference SQL."""

from __future__ import annotations

import pytest

from meterline.jobs import analyses, checks
from meterline.plans import analyses_sql
from meterline.plans import trips_sql
from tests.compare import assert_same_rows

CASES = [
    (checks.green_trip_checks, trips_sql.GREEN_TRIP_CHECKS_SQL),
    (checks.yellow_trip_checks, trips_sql.YELLOW_TRIP_CHECKS_SQL),
    (checks.revenue_mart_checks, trips_sql.REVENUE_MART_CHECKS_SQL),
    (checks.trip_check_report, trips_sql.TRIP_CHECK_REPORT_SQL),
    (checks.negative_fare_rows, trips_sql.NEGATIVE_FARE_ROWS_SQL),
    (checks.nonpositive_distance_rows, trips_sql.NONPOSITIVE_DISTANCE_ROWS_SQL),
    (checks.same_location_rows, trips_sql.SAME_LOCATION_ROWS_SQL),
    (checks.trip_source_freshness, trips_sql.TRIP_SOURCE_FRESHNESS_SQL),
    (analyses.trips_on_day, analyses_sql.TRIPS_ON_DAY_SQL),
    (analyses.longest_trip_hours, analyses_sql.LONGEST_TRIP_HOURS_SQL),
    (analyses.pickup_zone_frequency, analyses_sql.PICKUP_ZONE_FREQUENCY_SQL),
    (analyses.pickup_zone_frequency_sql, analyses_sql.PICKUP_ZONE_FREQUENCY_SQL),
    (analyses.zero_fare_count, analyses_sql.ZERO_FARE_COUNT_SQL),
    (analyses.distinct_pickup_locations, analyses_sql.DISTINCT_PICKUP_LOCATIONS_SQL),
    (analyses.same_zone_trip_counts, analyses_sql.SAME_ZONE_TRIP_COUNTS_SQL),
    (analyses.vendors_in_date_range, analyses_sql.VENDORS_IN_DATE_RANGE_SQL),
    (analyses.taxi_batch_questions, analyses_sql.TAXI_BATCH_QUESTIONS_SQL),
    (analyses.partitioned_clustered_trips, analyses_sql.PARTITIONED_CLUSTERED_TRIPS_SQL),
    (analyses.repartitioned_trip_copy, analyses_sql.REPARTITIONED_TRIP_COPY_SQL),
    (analyses.external_trip_table, analyses_sql.EXTERNAL_TRIP_TABLE_SQL),
    (analyses.native_trip_table, analyses_sql.NATIVE_TRIP_TABLE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_sql(spark, medium, duck_medium, job, reference):
    assert_same_rows(job(spark, medium), duck_medium, reference)


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, reference):
    assert_same_rows(job(spark, odd), duck_odd, reference)


def test_zone_frequency_is_in_rank_order_both_ways(spark, medium):
    for job in (analyses.pickup_zone_frequency, analyses.pickup_zone_frequency_sql):
        rows = [(r["trips"], r["zone"] is not None, r["zone"] or "") for r in job(spark, medium).collect()]
        assert rows == sorted(rows)

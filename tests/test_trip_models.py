"""Trip staging, facts and marts against their reference SQL."""

from __future__ import annotations

import pytest

from meterline.jobs import trips as jobs
from meterline.plans import trips_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("stage_green_trips", sql.STAGED_GREEN_TRIPS_SQL),
    ("stage_yellow_trips", sql.STAGED_YELLOW_TRIPS_SQL),
    ("stage_fhv_trips", sql.STAGED_FHV_TRIPS_SQL),
    ("zone_dimension", sql.ZONE_DIMENSION_SQL),
    ("trip_fact", sql.TRIP_FACT_SQL),
    ("fhv_trip_fact", sql.FHV_TRIP_FACT_SQL),
    ("valid_trips", sql.VALID_TRIPS_SQL),
    ("recent_trips", sql.RECENT_TRIPS_SQL),
    ("monthly_zone_revenue", sql.MONTHLY_ZONE_REVENUE_SQL),
    ("quarterly_revenue_growth", sql.QUARTERLY_REVENUE_GROWTH_SQL),
    ("quarterly_revenue_growth_calendar", sql.QUARTERLY_REVENUE_GROWTH_CALENDAR_SQL),
    ("monthly_fare_percentiles", sql.MONTHLY_FARE_PERCENTILES_SQL),
    ("trip_load_reconciliation", sql.TRIP_LOAD_RECONCILIATION_SQL),
    ("fhv_travel_time_ranking", sql.FHV_TRAVEL_TIME_RANKING_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, duck_medium, name, reference):
    df = getattr(jobs, name)(spark, medium)
    assert_same_rows(df, duck_medium, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, reference):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_odd, reference)

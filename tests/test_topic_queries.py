"""Topic and ride API queries against their reference SQL."""

from __future__ import annotations

import pytest

from meterline.jobs import messages as jobs
from meterline.plans import topic
from meterline.plans import topic_sql as sql
from tests.compare import assert_same_rows, spark_rows

CASES = [
    ("decode_trip_messages", sql.DECODE_TRIP_MESSAGES_SQL),
    ("quarantined_trip_messages", sql.QUARANTINED_TRIP_MESSAGES_SQL),
    ("topic_record_display", sql.TOPIC_RECORD_DISPLAY_SQL),
    ("trip_sessions_batch", sql.TRIP_SESSIONS_BATCH_SQL),
    ("top_sessions", sql.TOP_SESSIONS_SQL),
    ("session_drilldown", sql.SESSION_DRILLDOWN_SQL),
    ("approx_busiest_pairs", sql.APPROX_BUSIEST_PAIRS_SQL),
    ("session_gaps_per_pair", sql.SESSION_GAPS_PER_PAIR_SQL),
    ("topic_delivery_report", sql.TOPIC_DELIVERY_REPORT_SQL),
    ("ride_api_ingest", sql.RIDE_API_INGEST_SQL),
    ("average_ride_minutes", sql.AVERAGE_RIDE_MINUTES_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, duck_medium, name, reference):
    assert_same_rows(getattr(jobs, name)(spark, medium), duck_medium, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, reference):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_odd, reference)


def test_top_sessions_come_in_rank_order(spark, medium):
    rows = jobs.top_sessions(spark, medium).collect()
    hits = [r["num_hits"] for r in rows]
    assert len(rows) == 10 and hits == sorted(hits, reverse=True)


def test_long_gaps_split_each_pair_into_its_sessions(spark, medium):
    sessions = jobs.trip_sessions_batch(spark, medium).groupBy(*topic.PAIR).count()
    split = jobs.session_gaps_per_pair(spark, medium).selectExpr(*topic.PAIR, "gaps_over_300 + 1")
    assert spark_rows(split) == spark_rows(sessions)

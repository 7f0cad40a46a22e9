"""Physical plans: filters reach the scans, columns are pruned, lookups broadcast, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from meterline.jobs import analyses, checks, messages, shop, trips
from meterline.plans import marts


@pytest.fixture(scope="module")
def plan_of(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    return plan


def scans(plan: str) -> dict[str, tuple[str, str]]:
    out = {}
    for line in re.findall(r"FileScan parquet [^\n]*", plan):
        table = re.search(r"/(\w+)\.parquet", line)
        pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", line)
        schema = re.search(r"ReadSchema: (struct<.*?>)", line)
        out.setdefault(table.group(1) if table else "?", (pushed.group(1) if pushed else "", schema.group(1) if schema else ""))
    return out


def test_day_filter_reaches_the_scan_and_reads_one_column(spark, medium, plan_of):
    s = scans(plan_of(analyses.trips_on_day(spark, medium)))["yellow_tripdata"]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in s[0] and "LessThan(tpep_pickup_datetime" in s[0]
    assert s[1] == "struct<tpep_pickup_datetime:timestamp>"


def test_month_filter_passes_the_union_and_the_dedup_window(spark, medium, plan_of):
    found = scans(plan_of(trips.monthly_fare_percentiles(spark, medium)))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2020-04-01" in found["green_tripdata"][0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-04-01" in found["yellow_tripdata"][0]


def test_zero_fare_reads_only_the_fare(spark, medium, plan_of):
    s = scans(plan_of(analyses.zero_fare_count(spark, medium)))["yellow_tripdata"]
    assert "EqualTo(fare_amount,0.0)" in s[0] and s[1] == "struct<fare_amount:double>"


def test_zone_joins_broadcast_and_dedup_limits_before_the_shuffle(spark, medium, plan_of):
    plan = plan_of(trips.fact_table(spark, medium))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_dedup_sorts_trips_by_pickup_time_first(spark, medium, plan_of):
    for stage, pickup in ((trips.stage_green_trips, "lpep_pickup_datetime"), (trips.stage_yellow_trips, "tpep_pickup_datetime")):
        sorts = re.findall(r"Sort \[(\w+)#\d+ ASC NULLS FIRST, VendorID#", plan_of(stage(spark, medium)))
        assert sorts and set(sorts) == {pickup}


@pytest.mark.parametrize(
    "job",
    [trips.monthly_zone_revenue, checks.trip_check_report, shop.customer_dimension,
     messages.trip_sessions_batch, messages.decode_trip_messages, messages.ride_api_ingest],
    ids=lambda j: j.__name__,
)
def test_no_python_udf_in_the_plan(spark, medium, plan_of, job):
    plan = plan_of(job(spark, medium))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_revenue_aggregates_partially_before_the_shuffle(spark, medium, plan_of):
    plan = plan_of(marts.monthly_zone_revenue(trips.fact_table(spark, medium)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_sessions_are_computed_per_key_and_chunk(spark, medium, plan_of):
    plan = plan_of(messages.trip_sessions_batch(spark, medium))
    assert "_chunk" in plan and "MergingSessions" not in plan


def test_busiest_pairs_counts_the_topic_once(spark, medium, plan_of):
    pairs = messages.approx_busiest_pairs(spark, medium)
    pairs.collect()
    assert "ReusedExchange" in plan_of(pairs)


def test_batch_questions_count_zones_once(spark, medium, plan_of):
    answers = analyses.taxi_batch_questions(spark, medium)
    answers.collect()
    assert plan_of(answers).split("Initial Plan")[0].count("Subquery subquery#") == 1

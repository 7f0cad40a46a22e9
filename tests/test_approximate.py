"""Approximate queries against brute-force answers computed with exact Spark aggregates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meterline.jobs import analyses, messages, trips
from meterline.plans import marts
from meterline.sources.raw import read_table


def test_distinct_estimates_within_five_percent(spark, medium):
    y = read_table(spark, medium, "yellow_tripdata")
    exact = y.agg(
        F.count_distinct("PULocationID").alias("a"),
        F.count_distinct("VendorID", "tpep_pickup_datetime").alias("b"),
    ).first()
    est = analyses.approx_distinct_pickup_locations(spark, medium).first()
    assert abs(est["pickup_locations"] / exact["a"] - 1) <= 0.05
    assert abs(est["vendor_pickup_keys"] / exact["b"] - 1) <= 0.05


def _rank_bounds_hold(groups, values, keys, fractions):
    """Join each estimate to its group's values and check the rank-error bound exactly."""
    n = values.groupBy(*keys).agg(F.count("*").alias("n"))
    checks = []
    for name, p in fractions.items():
        ranks = (
            values.join(groups.select(*keys, F.col(name).alias("est")), keys)
            .groupBy(*keys)
            .agg(
                F.count_if(F.col("v") < F.col("est")).alias("below"),
                F.count_if(F.col("v") <= F.col("est")).alias("at_or_below"),
                F.count_if(F.col("v") == F.col("est")).alias("equal"),
            )
            .join(n, keys)
        )
        for r in ranks.collect():
            assert r["equal"] >= 1, "estimate must be one of the values"
            assert r["below"] <= math.ceil(p * r["n"] + 0.01 * r["n"])
            assert r["at_or_below"] >= math.floor(p * r["n"] - 0.01 * r["n"])
        checks.append(ranks.count())
    return checks


def test_approx_fare_percentiles_have_bounded_rank_error(spark, medium):
    est = trips.approx_monthly_fare_percentiles(spark, medium)
    green = trips.green_staged(spark, medium)
    yellow = trips.yellow_staged(spark, medium)
    both = marts._staged_union(green, yellow).where(marts.fare_qualifies())
    values = both.select(
        "service_type",
        F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"),
        F.col("fare_amount").cast("double").alias("v"),
    )
    counts = _rank_bounds_hold(est, values, ["service_type", "year_month"], {"p97": 0.97, "p95": 0.95, "p90": 0.90})
    assert counts[0] == est.count() > 20
    exact_max = values.groupBy("service_type", "year_month").agg(F.max("v").alias("m"))
    assert est.join(exact_max, ["service_type", "year_month"]).where(F.col("max_fare") != F.col("m")).count() == 0


def test_approx_travel_time_p90_has_bounded_rank_error(spark, medium):
    est = trips.approx_fhv_travel_time_p90(spark, medium)
    fact = trips.fhv_fact_table(spark, medium)
    values = fact.select(
        F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"),
        "pulocationid",
        "dolocationid",
        F.timestamp_diff("SECOND", "pickup_datetime", "dropoff_datetime").alias("v"),
    ).where(F.col("v").isNotNull())
    keys = ["year_month", "pulocationid", "dolocationid"]
    _rank_bounds_hold(est, values, keys, {"p90": 0.90})
    exact = values.groupBy(*keys).agg(F.count("*").alias("c"))
    assert est.join(exact, keys).where(F.col("trips") != F.col("c")).count() == 0
    assert est.count() == exact.count()


def test_busiest_pairs_include_heavy_and_exclude_light_pairs(spark, medium):
    decoded = messages.decode_trip_messages(spark, medium)
    total = decoded.count()
    exact = decoded.groupBy("PULocationID", "DOLocationID").count()
    got = {(r[0], r[1]): r[2] for r in messages.approx_busiest_pairs(spark, medium).collect()}
    for r in exact.collect():
        key = (r["PULocationID"], r["DOLocationID"])
        if r["count"] >= 0.01 * total:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert key not in got
    assert got


def test_trial_run_caps_rows_without_repeats(spark, medium):
    from meterline.jobs import builds

    capped = builds.trial_run_limit(spark, medium)
    staged = trips.stage_green_trips(spark, medium)
    assert capped.count() == 100 == capped.select("tripid").distinct().count()
    assert capped.join(staged.select("tripid", "pickup_datetime", "total_amount"),
                       ["tripid", "pickup_datetime", "total_amount"], "left_anti").count() == 0
    assert builds.trial_run_limit(spark, medium, enabled=False).count() == staged.count()

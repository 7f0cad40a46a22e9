"""Merged, compacted and reloaded trip tables hold what a full rebuild would."""

from __future__ import annotations

import glob
import os
import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.plans import monthly, trips
from meterline.sources.raw import read_table
from meterline.sources.replace import replace_partitions, replace_table, stored_table
from tests.compare import spark_rows

JANUARY = date(2020, 1, 1)


@pytest.fixture
def raw(spark, small):
    green, yellow = (read_table(spark, small, f"{name}_tripdata") for name in ("green", "yellow"))
    return green, yellow, trips.zone_dimension(read_table(spark, small, "taxi_zones"))


@pytest.fixture
def path(scratch) -> str:
    return os.path.join(scratch, f"months-{uuid.uuid4().hex[:8]}")


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_failed_replacement_keeps_the_earlier_table(spark, path):
    assert replace_table(spark.range(5), path) == 5
    with pytest.raises(PySparkException):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert stored_table(spark, path).count() == 5
    assert replace_table(spark.range(3), path) == 3 and stored_table(spark, path).count() == 3
    assert replace_table(spark.range(0), path) == 0 and stored_table(spark, path).count() == 0


def test_only_named_partitions_change(spark, path):
    rows = spark.range(12).withColumn("part", F.col("id") % 4)
    replace_partitions(rows, path, "part")
    before = files(path)
    replace_partitions(rows.where("part = 1 and id > 5"), path, "part", [1, 2])
    assert [r.id for r in spark.read.parquet(path).orderBy("id").collect()] == [0, 3, 4, 7, 8, 9, 11]
    kept = {f: t for f, t in before.items() if "part=0" in f or "part=3" in f}
    assert kept.items() <= files(path).items()


def test_reloaded_month_equals_a_full_rebuild(spark, raw, path):
    green, yellow, zones = raw
    monthly.store_months(green, yellow, zones, path)
    before = files(path)
    pickups = (F.trunc("lpep_pickup_datetime", "month"), F.trunc("tpep_pickup_datetime", "month"))
    kept = F.col("passenger_count") > 1
    month = [df.where((p == F.lit(JANUARY)) & kept) for df, p in zip((green, yellow), pickups, strict=True)]
    rest = [df.where((p != F.lit(JANUARY)) | kept) for df, p in zip((green, yellow), pickups, strict=True)]
    monthly.reload_month(JANUARY, *month, zones, path)
    fact = trips.trip_fact(trips.stage_green_trips(rest[0]), trips.stage_yellow_trips(rest[1]), zones)
    assert spark_rows(monthly.stored_fact(spark, path)) == spark_rows(fact)
    assert spark_rows(monthly.stored_revenue(spark, path)) == spark_rows(monthly.monthly_zone_revenue(fact))
    others = {f: t for f, t in before.items() if "2020-01-01" not in f}
    assert others and others.items() <= files(path).items()
    with pytest.raises(PySparkException):
        monthly.reload_month(JANUARY, *rest, zones, path)
    monthly.reload_month(JANUARY, green.limit(0), yellow.limit(0), zones, path)
    assert monthly.stored_fact(spark, path).where(F.trunc("pickup_datetime", "month") == F.lit(JANUARY)).count() == 0

"""Warehouse builds that replace their models in place, and the published trip topic."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.jobs import messages
from meterline.plans import marts, warehouse
from meterline.sources.raw import SHOP_TABLES, TRIP_TABLES, read_table
from meterline.sources.replace import stored_table
from tests.compare import spark_rows

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("lpep_pickup_datetime", T.StringType()),
        T.StructField("lpep_dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)


def test_published_messages_give_back_every_trip(spark, medium):
    published = messages.publish_trip_messages(spark, medium)
    assert published.where(F.col("key").isNotNull() | (F.col("topic") != "green_tripdata")).count() == 0
    decoded = published.select(F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")).select(
        F.to_timestamp("m.lpep_pickup_datetime").alias("p"),
        F.to_timestamp("m.lpep_dropoff_datetime").alias("d"),
        "m.PULocationID", "m.DOLocationID", "m.passenger_count", "m.trip_distance", "m.tip_amount",
    )
    source = read_table(spark, medium, "green_tripdata").select(
        "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "passenger_count", "trip_distance", "tip_amount",
    )
    assert decoded.count() == source.count()
    assert decoded.exceptAll(source).count() == 0 and source.exceptAll(decoded).count() == 0


@pytest.fixture
def place(scratch) -> str:
    return os.path.join(scratch, f"warehouse-{uuid.uuid4().hex[:8]}")


def files(path: str) -> set[str]:
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_taxi_build_replaces_models_and_keeps_skipped_ones(spark, small, place):
    raw = {name: read_table(spark, small, name) for name in TRIP_TABLES}
    zones = raw["taxi_zones"].select(F.col("LocationID").alias("DOLocationID"))
    sound = raw | {"green_tripdata": raw["green_tripdata"].join(zones, "DOLocationID", "left_semi")}
    built = {r.model: (r.status, r.row_count) for r in warehouse.build_taxi_warehouse(spark, sound, place).collect()}
    assert {status for status, _ in built.values()} == {"built"}
    for model, (_, count) in built.items():
        assert stored_table(spark, f"{place}/{model}").count() == count
    direct = marts.monthly_zone_revenue(stored_table(spark, f"{place}/trip_fact"))
    assert spark_rows(stored_table(spark, f"{place}/monthly_zone_revenue")) == spark_rows(direct)

    # A made-up trip to a zone that the lookup lacks fails a check of severity 'error'.
    wrong = raw["green_tripdata"].where("VendorID is not null").limit(1).withColumn("DOLocationID", F.lit(9999))
    before = {model: files(f"{place}/{model}") for model in built}
    again = warehouse.build_taxi_warehouse(spark, sound | {"green_tripdata": wrong}, place).collect()
    skipped = {r.model for r in again if r.status == "skipped"}
    assert skipped == {
        "trip_fact", "valid_trips", "recent_trips", "monthly_zone_revenue", "quarterly_revenue_growth", "monthly_fare_percentiles",
    }
    for model in built:
        assert (files(f"{place}/{model}") == before[model]) == (model in skipped)
    assert stored_table(spark, f"{place}/stage_green_trips").count() == 1
    errors = stored_table(spark, f"{place}/check_results").where("status = 'error'").collect()
    assert errors and {r.model for r in errors} == {"stage_green_trips"}


def test_shop_build_skips_marts_after_an_error(spark, small, place):
    raw = {name: read_table(spark, small, name) for name in SHOP_TABLES}
    late = raw["shop_payments"].where("created >= date'2018-01-01' and amount > 0")
    orders = raw["shop_orders"].limit(1).withColumn("user_id", F.lit(None).cast("long")).withColumn("status", F.lit("placed"))
    sound = {"shop_customers": raw["shop_customers"], "shop_orders": orders, "shop_payments": late}
    built = {r.model: (r.status, r.row_count) for r in warehouse.build_shop_warehouse(spark, sound, place).collect()}
    assert built["customer_dimension"] == ("built", raw["shop_customers"].count())
    twice = sound | {"shop_orders": orders.union(orders)}
    again = {r.model: (r.status, r.row_count) for r in warehouse.build_shop_warehouse(spark, twice, place).collect()}
    assert again["order_fact"] == again["customer_dimension"] == ("skipped", None)
    assert again["stage_shop_orders"] == ("built", 2)
    assert stored_table(spark, f"{place}/customer_dimension").count() == raw["shop_customers"].count()

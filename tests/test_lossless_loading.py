"""Loading keeps every row and column: made-up rides, messages, sessions and amounts."""

from __future__ import annotations

import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.functions.columns import percent_change
from meterline.plans import rides
from meterline.sources import json_records
from meterline.sources.topic import publish
from meterline.streaming import codec


def pages(spark, bodies):
    return spark.createDataFrame([(k, body) for k, body in enumerate(bodies)], "page_no long, body string")


def test_rides_of_every_listing_are_kept(spark):
    ride = json.dumps([{"vendor_name": "A"}, {"vendor_name": "B"}])
    assert rides.flatten_rides(pages(spark, [ride, "[]", ride, "[]"])).count() == 4
    with pytest.raises(Exception, match="not a JSON array"):
        rides.flatten_rides(pages(spark, [ride, "<html>"])).collect()


def test_batches_with_other_fields_keep_all_columns(spark, scratch):
    table = os.path.join(scratch, f"rides-{uuid.uuid4().hex[:8]}")
    rides.ingest_rides(pages(spark, [json.dumps([{"vendor_name": "A", "Tip_Amt": 2.5}])]), table)
    both = rides.ingest_rides(pages(spark, [json.dumps([{"vendor_name": "B"}])]), table)
    assert both.agg(F.sum("tip_amt")).first()[0] == 2.5
    assert rides.average_ride_minutes(both).first()[0] is None

    for name, record in (("one", {"a": 1}), ("two", {"b": 2})):
        with open(os.path.join(scratch, f"{name}.json"), "w") as f:
            f.write(json.dumps(record))
        loaded = json_records.load_json_normalized(spark, [os.path.join(scratch, f"{name}.json")], f"{table}-json")
    assert sorted(loaded.columns) == ["a", "b"] and loaded.count() == 2


def test_a_message_is_exactly_one_object(spark):
    good = ['{"PULocationID": 3}', '{"PULocationID": 3}\n', ' {"passenger_count": NaN} ', "{}"]
    bad = ['{"a": 1}{"a": 2}', '{"a": 1} junk }', "{'PULocationID': 3}", "[1]", "", '{"PULocationID": "x"}', '{"a": ']
    rows = [(0, k, bytearray(v.encode())) for k, v in enumerate(good + bad)]
    records = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")
    decoded = codec.decode_trip_messages(records).orderBy("msg_offset").collect()
    assert [r.decoded for r in decoded] == [True] * len(good) + [False] * len(bad)


def test_display_shows_invalid_bytes(spark):
    records = spark.createDataFrame(
        [("t", 0, 0, None, bytearray(b"a\xffb"))],
        "topic string, msg_partition int, msg_offset long, key binary, value binary",
    )
    assert codec.record_display(records).first().value_text == "a\ufffdb"


def test_second_publish_continues_the_offsets(spark, scratch):
    records = spark.range(40).select(F.lit("t").alias("topic"), F.lit(None).cast("binary").alias("key"), F.lit(b"v").alias("value"))
    folder = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
    publish(records, folder, 4)
    assert publish(records, folder, 4).select("msg_partition", "msg_offset").distinct().count() == 80


def test_growth_is_rounded_once(spark):
    rows = [(Decimal("112.3449997"), Decimal(100), 12.34), (Decimal("87.655"), Decimal(100), -12.35), (Decimal(1), Decimal(0), None)]
    frame = spark.createDataFrame(rows, "now decimal(38,9), before decimal(38,9), expected double")
    assert [r[0] for r in frame.select(percent_change(F.col("now"), F.col("before"))).collect()] == [r[2] for r in rows]

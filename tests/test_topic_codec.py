"""The decoder of trip messages: what counts as one JSON object, and how often it is parsed."""

from __future__ import annotations

import pytest

from meterline.streaming import codec

GOOD = '{"PULocationID": 3, "note": "}] {", "passenger_count": NaN}'


@pytest.mark.parametrize(
    "value,decodes",
    [
        (GOOD, True),
        ("  " + GOOD + "\n", True),
        ('{"nested": {"PULocationID": 1}, "list": [{}]}', True),
        ("{}", True),
        ('{"PULocationID": 3}]}', False),
        ('{"PULocationID": 3}] [{"PULocationID": 4}', False),
        ('{"PULocationID": 3}] [{"PULocationID": 4}]', False),
        ('{"PULocationID": 3} {"PULocationID": 4}', False),
        ('{"PULocationID": 3}, "mark": "1"} {"PULocationID": 4}', False),
        ('{"PULocationID": 3}}', False),
        ('{"PULocationID": 3', False),
        ('{"PULocationID": "three"}', False),
        ('{"lpep_pickup_datetime": "2019-10-01"}', False),
        ("[{}]", False),
        ("3", False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_whole_object_decodes(spark, value, decodes):
    record = spark.createDataFrame([(0, 1, None if value is None else bytearray(value, "utf8"))], "msg_partition int, msg_offset long, value binary")
    decoded = codec.decode_trip_messages(record)
    assert [row.decoded for row in decoded.collect()] == [decodes]
    assert codec.decoded_rows(decoded).count() == decodes
    assert codec.quarantined_rows(decoded).count() == (not decodes)


def test_each_record_is_parsed_once(spark, small):
    records = spark.read.parquet(f"{small}/trip_messages.parquet")
    decoded = codec.decoded_rows(codec.decode_trip_messages(records))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1

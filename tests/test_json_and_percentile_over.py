"""JSON record loading and per-row group percentiles; the records are made up."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline.operators.percentiles import percentile_over
from meterline.sources.json_records import load_json_normalized


def test_json_records_are_typed_snake_cased_and_appended(spark, scratch):
    folder = os.path.join(scratch, f"json-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    rows = [
        {"Trip_Pickup_DateTime": "2020-06-01T10:00:59Z", "Fare_Amt": 8.5, "vendor_name": "VTS", "Rate_Code": None},
        {"Trip_Pickup_DateTime": "2020-06-01T11:00:00Z", "Fare_Amt": 9, "vendor_name": "CMT", "Rate_Code": None},
    ]
    path = os.path.join(folder, "rides.json")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    table = os.path.join(folder, "table")
    load_json_normalized(spark, [path], table)
    loaded = load_json_normalized(spark, [path], table)
    types = dict(loaded.dtypes)
    assert types == {"fare_amt": "double", "trip_pickup_date_time": "timestamp", "vendor_name": "string"}
    assert loaded.count() == 4


def test_later_types_fit_the_table_or_leave_it_as_it_was(spark, scratch):
    folder = os.path.join(scratch, f"json-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)

    def load(fare):
        with open(os.path.join(folder, "rides.json"), "w") as f:
            f.write(json.dumps({"fare": fare}))
        return load_json_normalized(spark, [os.path.join(folder, "rides.json")], f"{folder}/table")

    load(1)
    with pytest.raises(Exception, match="doesn't fit bigint"):
        load(2.5)
    assert sorted(r.fare for r in load(3.0).collect()) == [1, 3]


def test_percentile_over_equals_the_window_form(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", None), ("b", 5.0), (None, 3.0), (None, 4.0)], "k string, v double"
    )
    got = sorted((tuple(r) for r in percentile_over(df, ["k"], "v", [0.5], ["p50"]).collect()), key=repr)
    window = df.withColumn("p50", F.percentile("v", 0.5).over(Window.partitionBy("k")))
    assert got == sorted((tuple(r) for r in window.collect()), key=repr)

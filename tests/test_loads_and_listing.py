"""Native copies of CSV files and a growing ride listing; all values are made up."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from meterline.jobs.messages import ride_listing_sync_live
from meterline.plans import listing, loads
from meterline.sources.replace import stored_table


@pytest.fixture
def path(scratch) -> str:
    return os.path.join(scratch, f"loads-{uuid.uuid4().hex[:8]}")


def test_a_value_or_column_that_does_not_fit_leaves_the_earlier_table(spark, path):
    schema = spark.createDataFrame([], "Id int, part double").schema
    spark.createDataFrame([("7", 0.5), (None, 1.5)], "ID string, part double").write.parquet(f"{path}/good")
    spark.createDataFrame([(8.0,)], "id double").write.parquet(f"{path}/short")
    assert loads.load_drifted_files(spark, [f"{path}/good", f"{path}/short"], schema, f"{path}/table") == 3
    for k, (rows, form) in enumerate((([(1.5,)], "id double"), ([("x",)], "id string"), ([("1.5",)], "id string"), ([(1, 2)], "id int, other int"))):
        spark.createDataFrame(rows, form).write.parquet(f"{path}/bad-{k}")
        with pytest.raises(Exception, match="doesn't fit int|that the table lacks"):
            loads.load_drifted_files(spark, [f"{path}/good", f"{path}/bad-{k}"], schema, f"{path}/table")
    assert sorted(stored_table(spark, f"{path}/table").fillna(-1).collect()) == [(-1, 1.5), (7, 0.5), (8, -1.0)]


def pages(spark, sizes):
    bodies = [(n, json.dumps([{"vendor_name": f"{n}.{k}"} for k in range(1, size + 1)])) for n, size in enumerate(sizes, 1)]
    return spark.createDataFrame(bodies, "page_no long, body string")


def loaded(spark, path):
    return sorted((r.vendor_name, r.load_run) for r in listing.stored_rides(spark, path).collect())


def test_a_run_reads_on_where_the_last_one_ended(spark, path):
    asked = []

    def served(*sizes):
        def from_page(first):
            asked.append(first)
            return pages(spark, sizes).where(F.col("page_no") >= first)
        return listing.sync_rides(spark, from_page, path)

    assert [served(0), served(3, 1, 0), served(3, 1, 0), served(3, 2, 2)] == [0, 4, 0, 3]
    assert asked == [1, 1, 2, 2]
    assert loaded(spark, path) == [("1.1", 1), ("1.2", 1), ("1.3", 1), ("2.1", 1), ("2.2", 2), ("3.1", 2), ("3.2", 2)]


def test_a_run_that_stopped_before_noting_its_end_is_replaced(spark, path):
    listing.sync_rides(spark, lambda first: pages(spark, [2]), path)
    # Rides of a second run whose end was never noted.
    half = spark.read.parquet(f"{path}/rides").withColumn("load_run", F.lit(2))
    half.write.mode("append").partitionBy("load_run").parquet(f"{path}/rides")
    assert len(loaded(spark, path)) == 2
    assert listing.sync_rides(spark, lambda first: pages(spark, [3]), path) == 1
    assert loaded(spark, path) == [("1.1", 1), ("1.2", 1), ("1.3", 2)]


def test_live_listing_is_loaded_from_its_last_page(spark, path):
    os.makedirs(f"{path}/api")
    for sizes in ([2, 1, 0], [2, 2, 1, 0]):
        for row in pages(spark, sizes).collect():
            with open(f"{path}/api/{row.page_no}.json", "w") as f:
                f.write(row.body)
        ride_listing_sync_live(spark, f"file://{path}/api/{{page}}.json", f"{path}/table")
    assert loaded(spark, f"{path}/table") == [("1.1", 1), ("1.2", 1), ("2.1", 1), ("2.2", 2), ("3.1", 2)]

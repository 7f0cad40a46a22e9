"""Merges keep what other writers and batches stored, and amounts never vanish."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.functions.columns import to_money
from meterline.plans.trips import stage_yellow_trips
from meterline.sources.raw import read_table
from meterline.sources.topic import publish
from meterline.streaming import codec, ingest


def test_amounts_that_do_not_fit_fail_the_job(spark):
    amounts = spark.createDataFrame([(1.5,), (None,)], "a double").select(to_money(F.col("a")).alias("m"))
    assert [None if r.m is None else float(r.m) for r in amounts.collect()] == [1.5, None]
    for bad in (float("nan"), float("inf"), 1e30):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "a double").select(to_money(F.col("a"))).collect()


def test_streams_with_their_own_checkpoints_share_a_table(spark, small, scratch):
    run = os.path.join(scratch, f"shared-{uuid.uuid4().hex[:8]}")
    messages = codec.encode_trip_messages(read_table(spark, small, "green_tripdata"))
    publish(messages.limit(30), f"{run}/topic", 2)
    for name in ("first", "second"):
        job = ingest.TopicIngest(f"{run}/topic", f"{run}/rows", f"{run}/bad", f"{run}/{name}")
        ingest.run_until_drained(spark, job)
        assert ingest.ingested(spark, job).count() == 30
    writers = spark.read.parquet(f"{run}/rows").select("writer").distinct().collect()
    assert len(writers) == 2 and "stream-None" not in {r.writer for r in writers}

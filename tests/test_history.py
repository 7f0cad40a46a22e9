"""The table of versions over small made-up deliveries."""

from __future__ import annotations

import os
import uuid
from datetime import date

import pytest

from meterline.operators.history import compared, history, take_delivery
from tests.compare import spark_rows

DAYS = [date(2020, 1, day) for day in (1, 2, 3, 4)]


def test_versions_follow_the_deliveries(spark, scratch):
    path = os.path.join(scratch, f"history-{uuid.uuid4().hex[:8]}")
    deliveries = [
        [(1, "new", 5), (2, None, 5)],
        [(1, "new", 5), (2, "sent", 5), (3, "new", None)],
        [(1, "New", 5), (3, "new", None)],
        [(1, "new", 5), (2, "sent", 6), (3, None, None)],
    ]
    for day, rows in zip(DAYS, deliveries, strict=True):
        for _ in range(2):
            take_delivery(spark.createDataFrame(rows, "id int, status string, shelf int"), path, ["id"], day)
    first, second, third, fourth = DAYS
    found = {(r.id, r.valid_from, r.valid_to): (r.status, r.shelf) for r in history(spark, path).collect()}
    assert found == {
        (1, first, third): ("new", 5),
        (1, third, fourth): ("New", 5),
        (1, fourth, None): ("new", 5),
        (2, first, second): (None, 5),
        (2, second, fourth): ("sent", 5),
        (2, fourth, None): ("sent", 6),
        (3, second, fourth): ("new", None),
        (3, fourth, None): (None, None),
    }
    before = spark_rows(history(spark, path))
    with pytest.raises(ValueError):
        take_delivery(spark.createDataFrame(deliveries[0], "id int, status string, shelf int"), path, ["id"], first)
    assert spark_rows(history(spark, path)) == before


def test_versions_are_compared_without_collecting_them(spark):
    current = spark.range(9).selectExpr("id", "'new' as status", "date'2020-01-01' as valid_from")
    both = compared(current, spark.range(9).selectExpr("id", "'sent' as status"), ["id"])
    ended = both.where("begins and old is not null")
    assert ended.count() == 9
    assert "Broadcast" not in ended._jdf.queryExecution().executedPlan().toString()

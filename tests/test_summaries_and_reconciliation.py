"""Period answers from stored day summaries, and the rows a reconciled load sets aside."""

from __future__ import annotations

import math
import os
import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.jobs import trips as jobs
from meterline.plans import reconciliation, summaries
from meterline.plans.marts import FARE_FRACTIONS, FARE_NAMES, fare_qualifies
from meterline.sources.raw import read_table
from tests.compare import spark_rows


@pytest.fixture
def path(scratch) -> str:
    return os.path.join(scratch, f"summaries-{uuid.uuid4().hex[:8]}")


def fares_by_period(green, yellow) -> dict[tuple, list[tuple]]:
    """All qualifying trips of each service and period."""
    groups = {}
    for service, staged in (("Green", green), ("Yellow", yellow)):
        day = F.to_date("pickup_datetime")
        starts = [F.trunc(day, p).alias(p) for p in summaries.PERIODS]
        for row in staged.where(fare_qualifies()).select("fare_amount", "pickup_locationid", "dropoff_locationid", *starts).collect():
            for period in summaries.PERIODS:
                groups.setdefault((service, period, row[period]), []).append((float(row[0]), row[1], row[2]))
    return groups


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_periods_are_answered_within_the_stated_errors(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = fares_by_period(jobs.green_staged(spark, folder), jobs.yellow_staged(spark, folder))
    found = {(r.service_type, r.period, r.period_start): r for r in jobs.trip_period_summaries(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, rows in expected.items():
        answer, n, fares = found[key], len(rows), [r[0] for r in rows]
        assert (answer.trips, answer.max_fare) == (n, max(fares))
        for estimate, exact in ((answer.pickup_locations, {r[1] for r in rows}), (answer.routes, {r[1:] for r in rows})):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
        for p, name in zip(FARE_FRACTIONS, FARE_NAMES, strict=True):
            assert sum(f < answer[name] for f in fares) <= math.ceil((p + 0.01) * n)
            assert sum(f <= answer[name] for f in fares) >= math.floor((p - 0.01) * n)


def test_a_replaced_day_corrects_its_periods_only(spark, small, path):
    green, yellow = jobs.green_staged(spark, small), jobs.yellow_staged(spark, small)
    summaries.store_summaries(summaries.summarise_days(green, yellow), path)
    before = {tuple(r)[:3]: r for r in summaries.period_summaries(spark, path).collect()}
    day = green.where(fare_qualifies()).agg(F.max(F.to_date("pickup_datetime"))).first()[0]
    of_day = F.to_date("pickup_datetime") == F.lit(day)
    # The day comes again without its green trips.
    summaries.replace_days(summaries.summarise_days(green.limit(0), yellow.where(of_day)), [day], path)
    after = {tuple(r)[:3]: r for r in summaries.period_summaries(spark, path).collect()}
    gone = green.where(fare_qualifies() & of_day).count()
    changed = {key for key in before if key not in after or before[key].trips != after[key].trips}
    assert gone > 0 and {k[:2] for k in changed} == {("Green", p) for p in summaries.PERIODS}
    assert all(before[k].trips - (after[k].trips if k in after else 0) == gone for k in changed)
    with pytest.raises(PySparkException, match="not of the days"):
        summaries.replace_days(summaries.summarise_days(green, yellow), [date(2020, 1, 1)], path)


def test_fact_and_rows_set_aside_hold_every_raw_row(spark, odd, path):
    green, yellow = (read_table(spark, odd, f"{name}_tripdata") for name in ("green", "yellow"))
    reconciliation.load_reconciled(green, yellow, jobs.zones_dimension(spark, odd), path)
    fact = reconciliation.stored_fact(spark, path)
    assert spark_rows(fact) == spark_rows(jobs.fact_table(spark, odd))
    aside = reconciliation.rows_set_aside(spark, path)
    for service, raw in (("Green", green), ("Yellow", yellow)):
        own = aside.where(F.col("service_type") == service).select(raw.columns)
        assert own.exceptAll(raw).count() == 0
        assert own.count() + fact.where(F.col("service_type") == service).count() == raw.count()

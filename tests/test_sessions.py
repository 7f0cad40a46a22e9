"""Chunked sessions against a brute-force sessioniser, with chunks short enough to cut sessions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators.sessions import session_aggregate

EPOCH = dt.datetime(2019, 10, 1)


def brute_force(rows, gap):
    out = []
    for key in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == key)
        run = [times[0]]
        for t in times[1:]:
            if t - run[-1] <= gap:
                run.append(t)
            else:
                out.append((key, run[0], run[-1], len(run)))
                run = [t]
        out.append((key, run[0], run[-1], len(run)))
    return sorted(out, key=repr)


def spark_sessions(spark, rows, gap, chunk):
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(seconds=t), EPOCH + dt.timedelta(seconds=t)) for k, t in rows],
        "k int, first timestamp, last timestamp",
    )
    got = session_aggregate(df, ["k"], "last", "first", gap, chunk).collect()
    return sorted(
        ((r["k"], int((r["first"] - EPOCH).total_seconds()), int((r["last"] - EPOCH).total_seconds()), r["num_hits"])
         for r in got),
        key=repr,
    )


events = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(min_value=0, max_value=4 * 3600)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_chunked_sessions_equal_brute_force(spark, rows):
    assert spark_sessions(spark, rows, "5 minutes", "10 minutes") == brute_force(rows, 300)


def test_session_crossing_many_chunks(spark):
    # One key with a row every four minutes for three hours: one session across 18 chunks.
    rows = [(1, 240 * i) for i in range(46)] + [(1, 240 * 45 + 301)]
    assert spark_sessions(spark, rows, "5 minutes", "10 minutes") == brute_force(rows, 300)
    assert len(brute_force(rows, 300)) == 2


def test_exact_gap_joins_and_one_second_more_splits(spark):
    rows = [(7, 0), (7, 300), (7, 601)]
    assert spark_sessions(spark, rows, "5 minutes", "1 hour") == [(7, 0, 300, 2), (7, 601, 601, 1)]

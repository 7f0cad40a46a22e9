"""Running maxima and neighbour gaps in chunks, against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from meterline.operators.chunked import neighbour_gaps, running_max


def test_running_max_over_chunk_edges(spark):
    rng = random.Random(4)
    rows = [(rng.choice([0, 1, None]), order, rng.choice([None, rng.randrange(900)])) for order in rng.sample(range(400), 150)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "k int, o long, v long")
    expected = []
    for key, order, value in rows:
        before = [v for k, o, v in rows if k == key and o < order and v is not None]
        expected.append((key, order, value, max(before, default=None)))
    for span in (7, 1000):
        found = running_max(df, ["k"], "o", "v", "before", span).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_neighbour_gaps_over_chunk_edges(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, None]), rng.choice([None, *range(0, 5000, 7)])) for _ in range(300)] + [(9, 50)]
    df = spark.createDataFrame(rows, "k int, s long").selectExpr("k", "timestamp_seconds(s) AS t")
    expected = Counter()
    for key in {k for k, _ in rows}:
        at = sorted(s for k, s in rows if k == key and s is not None)
        expected.update((key, b - a) for a, b in zip(at, at[1:]))
        expected[key, None] = 1
    for span in (100, 86_400):
        found = Counter()
        for r in neighbour_gaps(df, ["k"], "t", span).collect():
            found[r.k, r.gap] += r.times
        assert found == expected

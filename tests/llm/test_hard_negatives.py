"""Hard negatives against a comparison of all rows, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, block string"


def made_up_vectors(count: int, seed: int) -> list[tuple]:
    """Clustered vectors with equal ones, ties and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(12, size=count)] + 0.4 * rng.normal(size=(count, 8))).astype(np.float32)
    vectors[count // 2 : count // 2 + count // 4] = vectors[0]
    rows = [(k, v.tolist(), int(rng.integers(4)), 1, "clash") for k, v in enumerate(vectors)]
    odd = [
        (900_000, None, 1), (900_001, [1.0] * 8, None), (900_002, [None] + [1.0] * 7, 1), (900_003, [math.nan] * 8, 1),
        (900_004, [math.inf] * 8, 1), (900_005, [], 1), (900_006, [0.5, 0.25], 2), (900_010, [3e38] * 8, 1),
        (None, [1.0] * 8, 1), (900_020, [0.0] * 8, 3),
    ]
    return rows + [(*row, 1, "clash") for row in odd] + rows[:3] + rows[20:21]


def expected(rows: list[tuple]) -> list[tuple]:
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) or x > 1e30 for x in vector):
            continue
        whole[vec_id] = (np.array([math.floor(256 * x) for x in [*vector, *[0.0] * (8 - len(vector))]], np.int64), label)
    ids = np.array(sorted(whole))
    vectors, labels = (np.array([whole[k][part] for k in ids.tolist()]) for part in (0, 1))
    found = []
    for anchor in ids[ids % 20 == 0].tolist():
        scores = vectors @ whole[anchor][0]
        order = np.lexsort((ids, -scores))
        same = [k for k in order if labels[k] == whole[anchor][1] and ids[k] != anchor][:5]
        for k in same:
            near = [j for j in order if labels[j] != labels[k] and 80 * scores[k] <= 100 * scores[j] <= 100 * scores[k]]
            found += [
                (anchor, int(ids[k]), rank, int(ids[j]), int(scores[k]), int(scores[j])) for rank, j in enumerate(near[:5], 1)
            ]
    return sorted(found)


@pytest.mark.parametrize("count", [12, 3000])
def test_equals_comparing_all_rows(spark, monkeypatch, count):
    # Small leaves and blocks, so that the tree has several levels and tasks share leaves.
    for name, value in {"LEAF_ROWS": 100, "BLOCK_ROWS": 64, "BLOCK_QUERIES": 50, "TILE": 16, "SAMPLE_COMPONENTS": 8000}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors(count, 3)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    want = expected(rows)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert len(want) > 5


def test_ranges_pass_over_leaves_but_lose_no_row():
    rng = np.random.default_rng(1)
    centres = 500 * rng.normal(size=(40, 8))
    vectors = np.floor(centres[rng.integers(40, size=4000)] + 10 * rng.normal(size=(4000, 8)))
    longest = float(np.sqrt(np.square(vectors).sum(axis=1).max()))
    tree = hard_negatives.Tree(vectors[:800], longest, 20)
    leaf, tree.near, tree.far = tree.place(vectors)
    queries = vectors[:50]
    scores = queries @ vectors.T
    low = np.sort(scores, axis=1)[:, -20]
    visited = np.zeros((50, tree.leaves), bool)
    for number, at in tree.visits(queries, low, scores.max(axis=1)):
        visited[at, number] = True
    query, row = np.nonzero(scores >= low[:, None])
    assert visited[query, leaf[row]].all()
    assert visited.mean() < 0.5


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0

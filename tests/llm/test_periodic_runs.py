"""Periodic runs against a search of all stretches, on small made-up word sequences."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from meterline.llm import periodic_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every run as (start, period, length), from all periods and stretches."""
    smallest = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                smallest.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, period, end - start) for (start, end), period in smallest.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def sequences() -> list[list[int]]:
    """Made-up sequences: noise around repeated pieces of every length, which may repeat within themselves."""
    rng = random.Random(11)

    def noise(most: int, letters: int) -> list[int]:
        return [rng.randrange(letters) for _ in range(rng.randint(0, most))]

    found = []
    for letters in (1, 2, 3, 50):
        for _ in range(150):
            piece = noise(70, letters) or [0]
            if rng.random() < 0.4:
                piece = piece[: rng.randint(1, 9)] * rng.randint(1, 6) + noise(5, letters + 1)
            repeated = piece * rng.randint(2, 6) + piece[: rng.randint(0, len(piece))]
            found.append(noise(60, letters + 1) + repeated + noise(60, letters + 1) + repeated[: rng.randint(0, 90)])
    return found


def test_all_runs_of_many_sequences():
    total = 0
    for words in sequences():
        found = periodic_runs.find_runs(np.array(words, np.int64))
        got = list(zip(found.starts.tolist(), found.periods.tolist(), found.lengths.tolist(), strict=True))
        assert got == brute_force(words), words
        total += len(got)
    assert total > 400


@pytest.mark.parametrize("period", [*range(1, 40), 63, 64, 65, 95, 96, 97, 127, 128, 129, 500])
def test_exactly_three_repeats_are_enough(period):
    words = np.array([*range(1000, 1007), *[*range(period)] * 3, *range(2000, 2009)])
    found = periodic_runs.find_runs(words)
    assert found.lengths.tolist() == ([3 * period] if 3 * period >= 24 else [])
    words[7 + 3 * period - 1] = 999
    assert not len(periodic_runs.find_runs(words).starts)


def test_digests_of_odd_rows(docs, spark):
    text = "so " + "a b c d e\n" * 9 + "end " + "x y " * 40
    more = spark.createDataFrame([(100, text), (101, "w " * 24), (102, "w " * 23)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    rows = [tuple(r) for r in periodic_runs.run_digests(periodic_runs.periodic_runs(both)).collect()]
    expected = []
    for doc_id, text in both.collect():
        words = (text or "").encode().split()
        runs = brute_force(words)
        best = min(runs, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=None)
        flat = (None,) * 4 if best is None else (best[0], best[2], best[1], 1000 * best[2] // best[1])
        listed = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        kept = collapsed([word.decode() for word in words], runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)]
        expected.append((doc_id, len(runs), *flat, *digests))
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert sum(row[1] for row in rows) >= 3


def test_no_rows(no_docs):
    assert periodic_runs.periodic_runs(no_docs).count() == 0

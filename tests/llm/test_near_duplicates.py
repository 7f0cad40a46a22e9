"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from meterline.llm import ngram_join


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def all_pairs_groups(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), own in zip(rows, group, strict=True) if own == g and i is not None] for g in group}
    return [(i, len(s), min(ids[g], default=None), g) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def test_groups_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = ngram_join.near_duplicate_groups(docs).collect()
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in found]
    assert sorted(got, key=str) == sorted([row[:3] for row in all_pairs_groups(rows)], key=str)


def test_one_row_of_each_group_stays(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({group for _, _, _, group in all_pairs_groups(rows)})


def test_no_documents(no_docs):
    assert ngram_join.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("size", [2, 9, 150])
def test_tree_finds_every_link(size):
    rng = np.random.default_rng(size)
    base = [rng.integers(0, 1 << 63, 80, dtype=np.uint64) for _ in range(3)]
    sets = []
    for k in range(size):
        own = base[k % 3].copy()
        own[: rng.integers(0, 30)] = rng.integers(0, 1 << 63, dtype=np.uint64)
        sets.append(np.unique(own))
    group = list(range(size))
    for a, b in itertools.combinations(range(size), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            group = [group[a] if g == group[b] else g for g in group]
    links = ngram_join.linked(sets)
    found = list(range(size))
    for a, b in links:
        found = [found[a] if g == found[b] else g for g in found]
    assert len(links) == size - len(set(group))
    assert [group.index(g) for g in group] == [found.index(g) for g in found]

"""The backoff model against a direct version in memory."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from meterline.llm import exchange, katz


def words(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_direct_model_that_adds_up_to_one(docs, monkeypatch, order):
    # Many key ranges, some without a key of some block.
    monkeypatch.setattr(exchange, "SPAN_BYTES", 50)
    found = katz.score(docs, F.col("doc_id") % 3 != 0, order=order).collect()
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    training = [tokens for doc_id, tokens in rows if doc_id is None or doc_id % 3]

    def grams(tokens: list, length: int) -> list[tuple]:
        padded = ["start"] * (length - 1) + tokens
        return [tuple(padded[k : k + length]) for k in range(len(tokens))]

    counts = [Counter(gram for tokens in training for gram in grams(tokens, n)) for n in range(1, order + 1)]
    single = Counter({word: count for (word,), count in counts[0].items()})
    before, after = Counter(), defaultdict(list)
    for level in counts[1:]:
        for gram, count in level.items():
            before[gram[:-1]] += count
            after[gram[:-1]].append(gram[-1])
    size = sum(single.values())
    factors = [katz.discounts([sum(c == r for c in level.values()) for r in range(1, 7)]) for level in counts]

    def discounted(gram: tuple) -> float:
        count = counts[len(gram) - 1][gram]
        return factors[len(gram) - 1][min(count, 6)] * count

    unknown = 1 - sum(discounted((word,)) for word in single) / (size + 0.5)

    @cache
    def weight(head: tuple) -> float:
        left = 1 - sum(discounted((*head, word)) for word in after[head]) / (before[head] + 0.5)
        return left / (1 - sum(chance((*head[1:], word)) for word in after[head]))

    @cache
    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return discounted(gram) / (size + 0.5) if counts[0][gram] else unknown
        if counts[len(gram) - 1][gram]:
            return discounted(gram) / (before[gram[:-1]] + 0.5)
        return (weight(gram[:-1]) if before[gram[:-1]] else 1) * chance(gram[1:])

    for head in list(counts[order - 2])[:3]:
        if head[-1] is not None:
            assert sum(chance((*head, word)) for word in [*single, "unknown"]) == pytest.approx(1)
    expected = [
        (
            len(tokens),
            sum(single[word] > 0 for word in tokens),
            sum(math.log10((single[word] + 1) / (size + len(single) + 1)) for word in tokens),
            sum(math.log10(chance(gram)) for gram in grams(tokens, order)),
        )
        for _, tokens in rows
        if len(tokens) < 1000
    ]
    got = [(r.n_tokens, r.n_known, r.base_score, r.score) for r in found if r.n_tokens < 1000]
    for one, other in zip(sorted(got), sorted(expected), strict=True):
        assert one == pytest.approx(other)


def test_without_training_rows_everything_is_unknown(docs, no_docs):
    assert {r.score for r in katz.score(docs, F.lit(False)).collect()} == {0.0}
    assert katz.score(no_docs, F.lit(True)).count() == 0


def test_blocks_total_only_the_n_grams_that_they_share(spark, tmp_path, monkeypatch):
    # Made-up texts: each file is a block of its own, with 300 words of its own and one that all have.
    texts = [(k, " ".join(f"word{k}x{n}" for n in range(300)) + " common") for k in range(3)]
    for row in texts:
        spark.createDataFrame([row], "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(katz, "run_folder", lambda *_: f"{tmp_path}/run")
    scored = katz.score(spark.read.parquet(f"{tmp_path}/docs"), F.lit(True))
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in scored.collect()} == {(302, 302, 906)}
    # Shared are two starts, the common word, the end, and both together.
    assert spark.read.parquet(f"{tmp_path}/run/counts").agg(F.sum("size")).first()[0] == 3 * 5

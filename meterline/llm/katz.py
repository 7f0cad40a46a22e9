"""A Katz backoff model of word n-grams, trained on and applied to whole document tables.

The probability of a word after the words h is its Good-Turing discounted count where
it was seen after them in training, and otherwise the backoff weight of h times its
probability after h without the first word, and so on down to single words:

    P(w | h) = d(c(h w)) * c(h w) / (c(h) + 1/2)          if c(h w) > 0
             = a(h) * P(w | h without its first word)      otherwise

``a(h)`` is the mass that discounts leave over, divided by the mass that the shorter
context gives to words not seen after ``h``, both summed over the whole table, so that
the probabilities after every ``h`` add up to one exactly. The half keeps some mass
free even after words whose n-grams are all too frequent to be discounted. Single words
are discounted likewise, and the rest is the probability of an unknown word.

A text is its words in lower case (A-Z alone) and one end, after starts that are
no tokens themselves. Counts and weights live in tables partitioned by block
(see ``exchange``); nothing but a few counts of counts reaches the caller.

Most n-grams occur in one block only, which then knows all about them. So blocks
first exchange the leading bits of their keys, which take little space, and then
total only the keys whose leading bits several entries share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import run_folder
from meterline.llm.exchange import SENT, Block, answers, blocks, placed, send, span_count, totals
from meterline.llm.runs import distinct, mix, words

# Counts up to this one are discounted.
DISCOUNTED = 5
HALF = 0.5
START, END = np.uint64(0x5354415254 << 8), np.uint64(0x454E44 << 8)
# Words in the longest n-grams, if not told otherwise.
ORDER = 3
# The lowest bits of a key hold the number of words before the last one.
LENGTH = np.uint64(7)
# What a block first sends with the leading bits of a key: its training count, and the
# number of words before the last one in the bits of ``LENGTH``.
FIRST, SHARED = np.dtype("<u4"), np.dtype("u1")
# Then it sends training counts, and in their lowest bit whether the key also occurs outside
# training. An answer holds the total of both, and in its lowest bit whether this block answers
# for the key.
COUNT, ANSWER = np.dtype("<u4"), np.dtype("<u8")
# Two sums over the words seen after a context, and whether the block asks for their totals.
SUMS = np.dtype([("mass", "<f8"), ("chance", "<f8"), ("asked", "u1")])


class Tokens(NamedTuple):
    """All tokens of a block by position among the block's ascending distinct ``keys``.

    ``grams[k]`` are a token and the k words before it, ``before[k]`` the k + 1 words
    before a token. The tokens of row i are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    keys: np.ndarray
    grams: list[np.ndarray]
    before: list[np.ndarray]
    bounds: np.ndarray


def _joined(before: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    """Keys of n-grams with ``length`` words before the last one."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & ~LENGTH | np.uint64(length)


def _starts(order: int) -> np.ndarray:
    """Keys of the contexts before a text: one start, two starts and so on."""
    starts = [np.array([START])]
    for length in range(1, order - 1):
        starts.append(_joined(starts[-1], starts[0], length))
    return np.concatenate(starts)


def tokens_of(block: Block, order: int) -> Tokens:
    found, sizes = [], []
    for texts in block.texts:
        runs = words(texts)
        found.append(np.insert(runs.hashes & ~LENGTH, runs.bounds[1:], END))
        sizes.append(np.diff(runs.bounds) + 1)
    together = [np.concatenate(found)]
    del found
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def shifted(values: np.ndarray, start: int | np.uint64) -> np.ndarray:
        before = np.empty_like(values)
        before[1:] = values[:-1]
        before[bounds[:-1]] = start
        return before

    starts, count = _starts(order), len(together[0])
    for length in range(1, order):
        together.append(_joined(shifted(together[-1], starts[length - 1]), together[0], length))
    together = np.concatenate([*together, starts])
    keys, index = distinct(together)
    del together
    grams = [index[k * count : (k + 1) * count] for k in range(order)]
    before = [shifted(gram, start) for gram, start in zip(grams[:-1], index[order * count :], strict=True)]
    return Tokens(keys, grams, before, bounds)


class Counts(NamedTuple):
    """Training counts of a block's keys, which occur outside training, and for which this block answers."""

    count: np.ndarray
    outside: np.ndarray
    owned: np.ndarray


def _counted(tokens: Tokens, training: np.ndarray) -> Counts:
    """Training counts of n-grams and starts within a block."""
    weight = np.repeat(training, np.diff(tokens.bounds))
    counts = np.zeros(len(tokens.keys))
    for gram in tokens.grams:
        counts += np.bincount(gram, weight, len(counts))
    outside = np.zeros(len(counts), bool)
    for gram in tokens.grams:
        outside[gram[weight == 0]] = True
    starts = np.searchsorted(tokens.keys, _starts(len(tokens.grams)))
    counts[starts], outside[starts] = training.sum(), not training.all()
    return Counts(counts.astype(np.int64), outside, np.ones(len(counts), bool))


def _leading(keys: np.ndarray, spans: int) -> np.ndarray:
    """Keys without their last bytes, but with enough bits to tell most keys of a range apart."""
    kept = min(64, 8 * -(-(spans.bit_length() + 24) // 8))
    return keys >> np.uint64(64 - kept) << np.uint64(64 - kept) if kept < 64 else keys


def _first(tokens: Tokens, counts: Counts) -> np.ndarray:
    """What a block sends with the leading bits of its keys; starts are no n-grams and count nothing."""
    count = counts.count.copy()
    count[np.searchsorted(tokens.keys, _starts(len(tokens.grams)))] = 0
    return (count << 3 | (tokens.keys & LENGTH).astype(np.int64)).astype(FIRST)


def _counts_of_counts(order: int, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For n-grams of each length: how many were seen, how often, and how many once, twice and so on."""
    counters = []
    for length in range(order):
        seen = counts[(counts > 0) & (lengths == length)]
        small = np.bincount(seen[seen <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
        counters += [len(seen), seen.sum(), *small[1:]]
    return np.array(counters, float)


def _find_shared(order: int, keys: np.ndarray, index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the entries whose leading bits others have too, and statistics of all other entries."""
    shared = (np.bincount(index, minlength=len(keys)) > 1)[index]
    alone = values[~shared].astype(np.int64)
    return shared.astype(SHARED), _counts_of_counts(order, alone >> 3, alone & int(LENGTH))


def _total_counts(
    order: int, keys: np.ndarray, index: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(index, values >> 1, len(keys)).astype(np.int64)
    outside = np.zeros(len(keys), np.int64)
    outside[index[(values & 1) == 1]] = 1
    owner = np.zeros(len(index), np.int64)
    owner[np.unique(index, return_index=True)[1]] = 1
    counted = np.where(np.isin(keys, _starts(order)), 0, counts)
    answer = ((counts << 1 | outside)[index] << 1 | owner).astype(ANSWER)
    return answer, _counts_of_counts(order, counted, (keys & LENGTH).astype(np.int64))


def discounts(counts_of_counts: list[float]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED`` + 1; the last also serves all larger ones.

    Where a small corpus gives a factor outside 0 to 1, half an occurrence is
    taken off instead.
    """
    n = [0.0, *counts_of_counts]
    factors = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - HALF / r
    return factors


class Model(NamedTuple):
    """What holds for the whole table: sizes, and discounts of n-grams of each length."""

    tokens: float
    vocabulary: float
    factors: list[np.ndarray]
    unknown: float

    def mass(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Discounted counts of n-grams with ``length`` words before the last one."""
        return self.factors[length][np.minimum(counts, DISCOUNTED + 1)] * counts

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.mass(0, counts) / (self.tokens + HALF), self.unknown)


def _model(counters: list[float]) -> Model:
    width = DISCOUNTED + 3
    lengths = [counters[k : k + width] for k in range(0, len(counters), width)]
    factors = [discounts(length[2:]) for length in lengths]
    vocabulary, tokens, *word = lengths[0]
    lost = sum(n * r * (1 - factors[0][r]) for r, n in enumerate(word[:DISCOUNTED], 1))
    return Model(tokens, vocabulary, factors, (lost + HALF) / (tokens + HALF))


def _answered(folder: str, name: str, block: str, kind: np.dtype, size: int) -> np.ndarray:
    """The answers to the ``size`` keys that a block sent."""
    found = answers(folder, name, block, kind) if size else np.zeros(0, kind)
    if len(found) != size:
        raise RuntimeError("the documents were read in other blocks than before; keep files and settings unchanged")
    return found


def _shared(tokens: Tokens, folder: str, block: str) -> np.ndarray:
    return _answered(folder, "shared", block, SHARED, len(tokens.keys)).astype(bool)


def _look_up(tokens: Tokens, training: np.ndarray, folder: str, block: str) -> Counts:
    """Counts over the whole table: the block's own, but for keys that others may have too."""
    counts, shared = _counted(tokens, training), _shared(tokens, folder, block)
    found = _answered(folder, "counts", block, ANSWER, int(shared.sum()))
    counts.count[shared] = found >> np.uint64(2)
    counts.outside[shared] = (found & np.uint64(2)) > 0
    counts.owned[shared] = (found & np.uint64(1)) > 0
    return counts


def _asked(tokens: Tokens, counts: Counts) -> np.ndarray:
    """Flags of the contexts whose backoff weight the block needs: an n-gram unseen in training follows them."""
    flags = np.zeros(len(tokens.keys), bool)
    for gram, before in zip(tokens.grams[1:], tokens.before, strict=True):
        flags[before[counts.count[gram] == 0]] = True
    return flags & (counts.count > 0)


def _left_over(tokens: Tokens, counts: Counts, model: Model) -> np.ndarray:
    """For each key, two sums over the words seen after it in n-grams that the block answers for.

    They are the n-grams' discounted mass and the words' probabilities after the shorter context.
    """
    count = counts.count
    sums = np.zeros(len(count), SUMS)
    for length in range(1, len(tokens.grams)):
        place = np.full(len(count), -1, np.int32)
        place[tokens.grams[length]] = np.arange(len(tokens.grams[length]), dtype=np.int32)
        own = np.flatnonzero(counts.owned & (count > 0) & (place >= 0))
        # Training texts hold no unseen n-gram, so only contexts that occur outside them need a weight.
        own = own[counts.outside[tokens.before[length - 1][place[own]]]]
        at = place[own]
        shorter = count[tokens.grams[length - 1][at]]
        if length == 1:
            chance = model.word_probability(shorter)
        else:
            chance = model.mass(length - 1, shorter) / (count[tokens.before[length - 2][at]] + HALF)
        context = tokens.before[length - 1][at]
        for name, mass in (("mass", model.mass(length, count[own])), ("chance", chance)):
            sums[name] += np.bincount(context, mass, len(count))
    sums["asked"] = _asked(tokens, counts)
    return sums


def _total_sums(keys: np.ndarray, index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Totals for the entries that ask for them; the others get zeros, which take no space."""
    asked, sums = values["asked"] > 0, np.zeros(len(index), SUMS)
    for name in ("mass", "chance"):
        sums[name][asked] = np.bincount(index, values[name], len(keys))[index[asked]]
    sums["asked"] = asked
    return sums, np.zeros(1)


def score(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER
) -> DataFrame:
    """Train on the rows where ``training`` holds, then score every row of ``docs``.

    ``order`` is the number of words in the longest n-grams, from 2 to 8.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 of the add-one unigram
    probability) and ``score`` (log10 of the model's probability). An empty or
    null text is its end alone. Without training rows every token is unknown,
    with probability one.
    """
    if not 2 <= order <= int(LENGTH) + 1:
        raise ValueError(f"order must be from 2 to {int(LENGTH) + 1}, not {order}")
    folder = run_folder(docs.sparkSession, "katz")
    rows = placed(docs, text, {"doc_id": F.col(doc_id), "training": F.coalesce(training, F.lit(True))}, folder)
    spans = span_count(rows)

    def flags(block: Block) -> np.ndarray:
        return block.rows["training"].to_numpy().astype(float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = tokens_of(block, order)
            yield send(block.name, _leading(tokens.keys, spans), _first(tokens, _counted(tokens, flags(block))), spans)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = tokens_of(block, order)
            counts, shared = _counted(tokens, flags(block)), _shared(tokens, folder, block.name)
            values = (counts.count << 1 | counts.outside).astype(COUNT)
            yield send(block.name, tokens.keys[shared], values[shared], spans)

    alone = totals(rows.mapInArrow(compare, SENT), partial(_find_shared, order), FIRST, folder, "shared")
    several = totals(rows.mapInArrow(count, SENT), partial(_total_counts, order), COUNT, folder, "counts")
    width = order * (DISCOUNTED + 3)
    sums = alone.unionAll(several).agg(*(F.sum(F.col("counters")[k]) for k in range(width))).first()
    model = _model([x or 0.0 for x in sums])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = tokens_of(block, order)
            sums = _left_over(tokens, _look_up(tokens, flags(block), folder, block.name), model)
            told = (sums["mass"] > 0) | (sums["asked"] > 0)
            yield send(block.name, tokens.keys[told], sums[told], spans)

    totals(rows.mapInArrow(weigh, SENT), _total_sums, SUMS, folder, "contexts")

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = tokens_of(block, order)
            found = _look_up(tokens, flags(block), folder, block.name)
            counts, needed = found.count, _asked(tokens, found)
            masses = np.zeros((len(needed), 2))
            if needed.any():
                sums = answers(folder, "contexts", block.name, SUMS)
                sums = sums[sums["asked"] > 0]
                masses[needed] = np.stack([sums["mass"], sums["chance"]], axis=1)
            word = counts[tokens.grams[0]]
            chance = model.word_probability(word)
            for length, context in enumerate(tokens.before, 1):
                seen, after = counts[tokens.grams[length]], counts[context] + HALF
                mass, shorter_mass = masses[context].T
                backoff = np.where(after > HALF, (1 - mass / after) / (1 - shorter_mass), 1.0)
                chance = np.where(seen > 0, model.mass(length, seen) / after, backoff * chance)
            base = (word + 1) / (model.tokens + model.vocabulary + 1)
            starts = tokens.bounds[:-1]
            count = len(starts)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows["doc_id"].combine_chunks(),
                    block.rows["training"].combine_chunks(),
                    pa.array(np.diff(tokens.bounds)),
                    pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                    pa.array(np.full(count, int(model.tokens))),
                    pa.array(np.add.reduceat(np.log10(base), starts)),
                    pa.array(np.add.reduceat(np.log10(chance), starts)),
                ],
                schema.names,
            )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("training", T.BooleanType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()),
            T.StructField("train_tokens", T.LongType()),
            T.StructField("base_score", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return rows.mapInArrow(evaluate, schema)

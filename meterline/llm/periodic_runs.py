"""Periodic runs of words in texts, found with string synchronising sets.

A run is a stretch of consecutive words in which words ``period`` apart are equal,
which no neighbouring word extends, with the smallest such period. Runs of at
least ``LEAST_LENGTH`` words and ``LEAST_REPEATS`` periods count.

For every dyadic scale P, hashes of the next P / 2 words choose a synchronising
set: a position belongs to it if its hash, or the one P / 2 further on, is the
least between the two. Whether a position is chosen depends only on the next P
words, so equal passages are marked alike, and any P / 2 neighbours hold a mark.
Two successive marks with equal contexts propose their distance as a period. With
contexts of 1.5 P and 2 P words, every run of a period from P to 2 P has such a
pair: the context is long enough that nothing shorter than the period matches,
and short enough to fit into the run twice.

Periods below ``SMALLEST_SCALE`` are left out of the scales. The highly periodic
regions that have them are found by comparing each word with those just before.
Proposals are only hints: each run is measured word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from meterline.llm.runs import mix

LEAST_LENGTH, LEAST_REPEATS = 24, 3
SMALLEST_SCALE = 8
# Words of texts that are searched together; a longer text is searched alone.
WORDS_AT_A_TIME = 1 << 18

_LATER = np.uint64(0x9E3779B97F4A7C15)


class Found(NamedTuple):
    """Runs ordered by start, then period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _joined(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Hash of each position's entry and the one ``apart`` positions on."""
    return mix(hashes[:-apart] + mix(hashes[apart:] * _LATER))


def synchronising_set(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Positions whose hash, or the one ``apart`` further on, is the least between the two; ``apart`` is a power of 2."""
    least, width = hashes, 1
    while width < apart:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least, near, far = least[: len(hashes) - apart], hashes[:-apart], hashes[apart:]
    return np.flatnonzero((far <= least) | ((near <= least) & (near <= far)))


def proposals(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and distances of successive equal contexts, scale by scale; ``words`` are numbers."""
    half, scale = mix(words.astype(np.uint64) + np.uint64(1)), SMALLEST_SCALE
    for step in (1 << k for k in range((SMALLEST_SCALE // 2).bit_length() - 1)):
        half = _joined(half, step) if len(half) > step else half[:0]
    while len(words) >= LEAST_REPEATS * scale:
        step = scale // 2
        marks, whole = synchronising_set(half, step), _joined(half, step)
        for apart in (step, scale):
            context = _joined(whole, apart)
            at = marks[: np.searchsorted(marks, len(context))]
            order = np.argsort(context[at], kind="stable")
            first, second = at[order[:-1]], at[order[1:]]
            near = (context[first] == context[second]) & (second - first >= scale) & (second - first <= 2 * scale)
            yield first[near], (second - first)[near]
        half, scale = whole, 2 * scale


def _equal_words(words: np.ndarray, low: int, period: int, forward: bool) -> int:
    """How many words from ``low`` on (or before it) equal the word ``period`` further on."""
    count, step = 0, 64
    while True:
        if forward:
            near, far = words[low + count : low + count + step], words[low + count + period : low + count + period + step]
            near = near[: len(far)]
        else:
            end = low - count
            near, far = words[max(0, end - step) : end][::-1], words[max(0, end - step) + period : end + period][::-1]
        differ = np.flatnonzero(near != far)
        if len(differ):
            return count + int(differ[0])
        count += len(near)
        if len(near) < step:
            return count
        step *= 2


def _small_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the stretches with a period below ``SMALLEST_SCALE``."""
    for period in range(1, min(SMALLEST_SCALE, len(words))):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[period:] == words[:-period], [False]])))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(LEAST_LENGTH, LEAST_REPEATS * period)
        yield from ((start, end, period) for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def _large_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the stretches that synchronising sets lead to."""
    for positions, distances in proposals(words):
        order = np.lexsort((positions, distances))
        period, end = 0, 0
        for at, distance in zip(positions[order].tolist(), distances[order].tolist(), strict=True):
            if distance == period and at + period < end:
                continue
            period, end = distance, at + distance + _equal_words(words, at, distance, True)
            start = at - _equal_words(words, at, distance, False)
            if end - start >= max(LEAST_LENGTH, LEAST_REPEATS * period):
                yield start, end, period


def find_runs(words: np.ndarray) -> Found:
    """All runs in a sequence of whole numbers that stand for words."""
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in chain(_small_periods(words), _large_periods(words)):
        smallest[start, end] = min(period, smallest.get((start, end), period))
    rows = sorted((start, period, end) for (start, end), period in smallest.items())
    starts, periods, ends = np.array(rows, np.int64).reshape(-1, 3).T
    return Found(starts, ends - starts, periods)


def repeated_words(found: Found, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run after its first period."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, found.starts + found.periods, 1)
    np.add.at(edges, found.starts + found.lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _search(texts: list[list[bytes]]) -> Iterator[tuple[Found, bytes]]:
    """Runs and collapsed text of each list of words, searched as one sequence."""
    numbers = {word: k for k, word in enumerate(set(chain.from_iterable(texts)), len(texts))}
    # A number of its own follows each text, so no run crosses from one to the next.
    closed = (chain(map(numbers.__getitem__, text), (k,)) for k, text in enumerate(texts))
    sequence = np.fromiter(chain.from_iterable(closed), np.int64)
    found = find_runs(sequence)
    kept = ~repeated_words(found, len(sequence))
    low = 0
    for text in texts:
        high = low + len(text)
        first, last = np.searchsorted(found.starts, (low, high))
        own = Found(found.starts[first:last] - low, found.lengths[first:last], found.periods[first:last])
        yield own, b" ".join(text if first == last else compress(text, kept[low:high].tolist()))
        low = high + 1


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every whole text, and the text without their repeats.

    Words are what lies between spaces and the control characters 9 to 13. Returns
    ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period`` in words,
    ordered by start, then period) and ``collapsed``: the words joined by single
    spaces, without those that lie in a run after its first period. Null and empty
    texts have no runs and collapse to an empty text. Repeated rows give repeated
    results.
    """

    def found_in(rows: list[tuple[object, list[bytes]]]) -> pa.RecordBatch:
        results = list(_search([words for _, words in rows]))
        bounds = np.cumsum([0, *(len(found.starts) for found, _ in results)]).astype(np.int32)
        columns = [np.concatenate([getattr(found, name) for found, _ in results]) for name in Found._fields]
        runs = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([doc for doc, _ in rows], id_type),
                pa.ListArray.from_arrays(pa.array(bounds), runs),
                pa.array([collapsed for _, collapsed in results], pa.binary()).view(pa.string()),
            ],
            ["doc_id", "runs", "collapsed"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                # Bytes are split at the same characters as the words above.
                words = (value.as_py() or b"").split()
                if held and size + len(words) > WORDS_AT_A_TIME:
                    yield found_in(held)
                    held, size = [], 0
                held.append((doc, words))
                size += len(words)
        if held:
            yield found_in(held)

    id_field = T.StructField("doc_id", docs.schema[doc_id].dataType)
    id_type = to_arrow_type(id_field.dataType)
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType(
        [id_field, T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType())]
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats of its period, the first of equals; null without one."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row for each row of ``periodic_runs``: its strongest run, and all runs and the text as digests.

    ``exponent_milli`` is how often the period fits into the strongest run, in
    thousandths. A text without runs has nulls there.
    """
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", strongest_run(F.col("runs")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

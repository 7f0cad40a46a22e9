"""Similarity digests of texts from their statistically improbable byte windows.

1. Every window of 32 bytes gets its entropy, from the number of equal byte
   pairs in it. How often each entropy occurs in the whole collection gives
   its rarity.
2. Among any 64 neighbouring windows the rarest wins, the leftmost on a tie.
   Windows that win at least 16 times are the text's features. They depend on
   the text around them alone, so an edit leaves features elsewhere in place.
3. Features enter a Bloom filter of 2048 bits in text order. A filter holds 128
   features; then the next one of the chain begins.

Two digests are compared filter by filter: the bits in common, less those
expected by chance, over the most that could be in common.

An empty text has an empty digest, which is like an empty one (1) and unlike any
other (0). Equal texts have equal digests.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.runs import mix, texts_of

WINDOW, NEIGHBOURS, LEAST_WINS = 32, 64, 16
ENTROPIES = WINDOW * (WINDOW - 1) // 2 + 1
FILTER_BITS, BITS_PER_FEATURE, FEATURES_PER_FILTER = 2048, 5, 128
_GAP = WINDOW + NEIGHBOURS
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
# Bytes of text whose windows are ranked at a time.
TEXT_BYTES = 1 << 19


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with a gap after every text, and each text's first and last window."""
    gap = bytes(_GAP)
    data = np.frombuffer(gap + b"".join(part for text in texts for part in (text, gap)), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = _GAP + np.concatenate([[0], np.cumsum(sizes[:-1] + _GAP)]).astype(np.int64)
    counts = np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)
    return data, starts, starts + counts


def _equal_pairs(data: np.ndarray) -> np.ndarray:
    """Number of equal byte pairs in the window from each position on."""
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = (data[:-lag] == data[lag:]).view(np.uint8)
        after[:-lag] += equal
        before[lag:] += equal
    change = before[WINDOW:].astype(np.int16) - after[:-WINDOW]
    first = before[:WINDOW].sum(dtype=np.int64)
    return np.concatenate([[first], first + np.cumsum(change, dtype=np.int32)])


def _inside(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Flags of the positions at which a text's own windows begin."""
    edges = np.zeros(size + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops, -1)
    return np.cumsum(edges[:-1], dtype=np.int8).view(bool)


def count_entropies(texts: list[bytes]) -> np.ndarray:
    """How many windows of ``texts`` have each entropy."""
    data, starts, stops = _laid_out(texts)
    pairs = _equal_pairs(data)
    return np.bincount(pairs[_inside(len(pairs), starts, stops)], minlength=ENTROPIES)


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy, the rarest first."""
    ranks = np.empty(ENTROPIES, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(ENTROPIES)
    return ranks


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, one row of 64-bit words per filter."""
    data, starts, stops = _laid_out(texts)
    pairs = _equal_pairs(data)
    shift = len(pairs).bit_length()
    kind = np.uint32 if shift + ENTROPIES.bit_length() < 32 else np.uint64
    nothing = np.iinfo(kind).max
    keys = (ranks.astype(kind) << kind(shift))[pairs] | np.arange(len(pairs), dtype=kind)
    keys[~_inside(len(pairs), starts, stops)] = nothing
    reach = 1
    while reach < NEIGHBOURS:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    # Winners move to the right only, so equal ones stand together.
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    wins = np.diff(np.append(firsts, len(keys)))
    chosen = keys[firsts]
    chosen = chosen[(chosen != nothing) & (wins >= LEAST_WINS)]
    at = np.sort((chosen & kind((1 << shift) - 1)).astype(np.int64))
    window = np.ascontiguousarray(data[at[:, None] + np.arange(WINDOW)]).view(np.uint64)
    features = mix((mix(window) * _FACTORS).sum(axis=1, dtype=np.uint64))
    bounds = np.searchsorted(at, np.append(starts, len(data)))
    return [_filters(features[low:high]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def _filters(features: np.ndarray) -> np.ndarray:
    count = -(-len(features) // FEATURES_PER_FILTER)
    bits = np.zeros((count, FILTER_BITS), bool)
    row = np.arange(len(features)) // FEATURES_PER_FILTER
    for k in range(BITS_PER_FEATURE):
        bits[row, (features >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64).reshape(count, FILTER_BITS // 64)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Similarity of two digests, 0 to 1: the mean over both of each filter's best match."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    size, other_size = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other))
    best, other_best = np.zeros(len(one)), np.zeros(len(other))
    for k, filter_ in enumerate(one):
        common = np.bitwise_count(other & filter_).sum(axis=1, dtype=np.int64)
        chance = size[k] * other_size / FILTER_BITS
        score = np.clip((common - chance) / (np.minimum(size[k], other_size) - chance), 0, 1)
        best[k] = score.max()
        other_best = np.maximum(other_best, score)
    return float((best @ size / size.sum() + other_best @ other_size / other_size.sum()) / 2)


def spelled(digest: np.ndarray) -> str:
    """A digest as text."""
    return base64.b64encode(digest.tobytes()).decode()


def corpus_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rarity of every entropy over all windows of all rows of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPIES, np.int64)
        for batch in batches:
            for texts in texts_of(batch.column(0), TEXT_BYTES):
                data, offsets = texts.data.tobytes(), texts.offsets.tolist()
                total += count_entropies([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        yield pa.RecordBatch.from_pydict({"entropy": np.arange(ENTROPIES), "windows": total})

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(run, "entropy long, windows long")
    counts = np.zeros(ENTROPIES, np.int64)
    for entropy, windows in counted.groupBy("entropy").agg(F.sum("windows")).collect():
        counts[entropy] = windows
    return rarity_ranks(counts)

"""Words, lines and word windows of many texts at once, as 64-bit hashes.

A batch of texts arrives as one Arrow buffer. The functions here find the runs
of bytes between separators and hash all of them with a few array operations,
so no text is split into Python objects. Hashes depend only on the bytes, hence
they agree between machines, runs and batches.

Words are runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time, which bounds the memory of a task.
CHUNK_BYTES = 1 << 21

WORD_BREAKS = np.zeros(256, bool)
WORD_BREAKS[[9, 10, 11, 12, 13, 32]] = True
LINE_BREAKS = np.zeros(256, bool)
LINE_BREAKS[10] = True

_random = np.random.Generator(np.random.PCG64(20190101))
_FACTORS = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# One random value per byte. The second table gives A-Z the values of a-z.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            table = np.full(max(length, CHUNK_BYTES >> 1), base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


class Texts(NamedTuple):
    """Consecutive rows of a batch: UTF-8 bytes and the rows' offsets into them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Runs(NamedTuple):
    """Runs between separators; those of row i are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The rows of a binary column in chunks of about ``chunk_bytes``; null is empty."""
    if column.null_count:
        column = column.fill_null(b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def hash_runs(texts: Texts, breaks: np.ndarray, values: np.ndarray) -> Runs:
    """Find and hash the runs of bytes between ``breaks`` in every row."""
    data, offsets = texts.data, texts.offsets
    inside = ~breaks[data]
    size = len(data)
    edges = offsets[(offsets > 0) & (offsets < size)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    run = 0
    while run < len(starts):
        stop = max(run + 1, int(np.searchsorted(starts, starts[run] + (CHUNK_BYTES >> 2))))
        low, high = starts[run], ends[stop - 1]
        powers, inverses = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        begin = starts[run:stop] - low
        hashes[run:stop] = (sums[ends[run:stop] - low] - sums[begin]) * inverses[begin]
        run = stop
    return Runs(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def words(texts: Texts, fold_case: bool = True) -> Runs:
    """The words of every row, with A-Z read as a-z when ``fold_case``."""
    return hash_runs(texts, WORD_BREAKS, FOLDED_VALUES if fold_case else BYTE_VALUES)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct ``values`` and each value's position among them, in little memory."""
    order = np.argsort(values)
    ascending = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(ascending[1:], ascending[:-1], out=first[1:])
    index = np.empty(len(values), np.int32)
    index[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return ascending[first], index


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` runs from each position on; rows are not told apart."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _FACTORS[k]
    return mix(total)


def shingle_sets(found: Runs, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct ``size``-word windows.

    A row with fewer words has its whole word sequence as the only element, and
    a row without words has an empty set.
    """
    rolled = windows(found.hashes, size)
    sets = []
    for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(rolled[low : high - size + 1]))
        elif high > low:
            total = (found.hashes[low:high] * _FACTORS[: high - low]).sum(dtype=np.uint64)
            sets.append(mix(np.array([total + np.uint64(high - low)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

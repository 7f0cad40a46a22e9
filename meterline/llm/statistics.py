"""Counts that describe a text's form, for quality models and rules.

Counts are exact over whole texts. ``shares`` turns them into proportions that
don't depend on a text's length or language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.runs import BYTE_VALUES, LINE_BREAKS, WORD_BREAKS, Texts, hash_runs, mix, texts_of, windows, words

REPEAT_WINDOW = 8
COUNTS = (
    "n_chars",  # code points
    "n_words",  # runs of bytes other than space and the controls 9 to 13
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_exclaims",  # exclamation marks
    "n_upper",  # A to Z
    "n_digits",  # 0 to 9
    "n_distinct_words",
    "n_lines",  # lines with a word
    "n_dup_lines",  # of those, equal to an earlier line
    "n_repeat_words",  # words in 8-word windows that occur twice or more
)
_CLASSES = {"n_symbols": b"#*$%&|<>", "n_exclaims": b"!", "n_upper": bytes(range(65, 91)), "n_digits": b"0123456789"}


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_TABLES = {name: _flags(members) for name, members in _CLASSES.items()}
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80


def _distinct_per_row(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    keys = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.bincount(row[np.unique(keys, return_index=True)[1]], minlength=rows)


def count(texts: Texts) -> dict[str, np.ndarray]:
    """All ``COUNTS`` of every row."""
    data, offsets, rows = texts.data, texts.offsets, texts.rows
    owner = np.arange(rows)

    def per_row(table: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(table[data])
        return np.diff(np.searchsorted(at, offsets))

    found = words(texts, fold_case=False)
    n_words = np.diff(found.bounds)
    word_row = np.repeat(owner, n_words)

    lines = hash_runs(texts, LINE_BREAKS, BYTE_VALUES)
    line_row = np.repeat(owner, np.diff(lines.bounds))
    worded = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    n_lines = np.bincount(line_row[worded], minlength=rows)

    rolled = windows(found.hashes, REPEAT_WINDOW)
    at = np.flatnonzero(word_row[: len(rolled)] == word_row[REPEAT_WINDOW - 1 :])
    keys = mix(rolled[at] + word_row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    repeated = at[np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))]
    edges = np.zeros(len(word_row) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + REPEAT_WINDOW] -= 1
    covered = np.cumsum(edges)[:-1] > 0

    n_chars = per_row(_CHARACTER_STARTS)
    return {
        "n_chars": n_chars,
        "n_words": n_words,
        "word_chars": n_chars - per_row(WORD_BREAKS),
        **{name: per_row(table) for name, table in _TABLES.items()},
        "n_distinct_words": _distinct_per_row(found.hashes, word_row, rows),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct_per_row(lines.hashes[worded], line_row[worded], rows),
        "n_repeat_words": np.bincount(word_row[covered], minlength=rows),
    }


def with_counts(docs: DataFrame, columns: dict[str, Column], text: str = "text") -> DataFrame:
    """The given columns of ``docs`` and the ``COUNTS`` of its text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(batch.num_columns - 1)):
                rows = batch.slice(texts.first, texts.rows)
                counts = count(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], *(pa.array(counts[name], pa.int64()) for name in COUNTS)], schema.names
                )

    chosen = docs.select(*(c.alias(name) for name, c in columns.items()), F.col(text).cast("binary").alias("_text"))
    schema = T.StructType([*chosen.schema.fields[:-1], *(T.StructField(name, T.LongType()) for name in COUNTS)])
    return chosen.mapInArrow(run, schema)


def with_rows_and_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``whole_row``, and the ``COUNTS`` of its text.

    A filter on the counts can so be applied to whole documents without joining them
    again, whatever their columns are called. Only texts are sent to be counted.
    """

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
    def counted(column: pa.Array) -> pa.Array:
        found = [count(texts) for texts in texts_of(column)]
        values = [np.concatenate([np.zeros(0, np.int64), *(part[name] for part in found)]) for name in COUNTS]
        return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], list(COUNTS))

    rows = docs.select(F.struct(*docs.columns).alias("whole_row"), counted(F.col(text).cast("binary")).alias("counts"))
    return rows.select("whole_row", "counts.*")


def shares() -> dict[str, Column]:
    """Proportions of the counts, 0 where there is nothing to divide by."""

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "exclaim_share": ratio("n_exclaims", "word_chars"),
        "upper_share": ratio("n_upper", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "word_length": ratio("word_chars", "n_words"),
        "distinct_share": ratio("n_distinct_words", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
    }

"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding every section by itself gives other tokens than the document has. Here
a text is encoded once, the tokens' character spans are laid over the spans of
its sections, and every token is counted in exactly one section:

* a token within one section counts there;
* a token that crosses a boundary counts in the section that holds most of its
  characters, and in the earlier one on a tie;
* a character that is split between tokens belongs to the token of its first
  byte, and a token with only later bytes counts where that character lies.

Sections are the lines of a text, each with its line break. The counts of a
document's sections add up to the tokens of the whole text. An empty or null
text is one empty section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.byte_bpe import ROWS_AT_A_TIME, RankEncoder, SharedEncoder


def attribute(
    token_starts: np.ndarray, token_ends: np.ndarray, section_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Section of every token, and whether it crosses a boundary; spans in characters."""
    first_char = np.where(token_ends > token_starts, token_starts, np.maximum(token_starts - 1, 0))
    last_char = np.maximum(token_ends - 1, first_char)
    section = np.searchsorted(section_starts, first_char, "right") - 1
    last = np.searchsorted(section_starts, last_char, "right") - 1
    crossing = last > section
    for token in np.flatnonzero(crossing).tolist():
        inner = section_starts[section[token] + 1 : last[token] + 1]
        edges = np.concatenate([[token_starts[token]], inner, [token_ends[token]]])
        section[token] += int(np.argmax(np.diff(edges)))
    return section, crossing


def count_by_line(text: str, ids: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Start, end, tokens and boundary tokens of each line of ``text``."""
    data = np.frombuffer(text.encode(), np.uint8)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    breaks = before[np.flatnonzero(data == 10) + 1]
    starts = np.concatenate([[0], breaks[breaks < before[-1]]])
    ends = np.cumsum(lengths[ids])
    section, crossing = attribute(before[ends - lengths[ids]], before[ends], starts)
    return {
        "start": starts,
        "end": np.concatenate([starts[1:], before[-1:]]),
        "n_tokens": np.bincount(section, minlength=len(starts)),
        "n_crossing": np.bincount(section[crossing], minlength=len(starts)),
    }


def line_token_counts(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every line of every row of ``docs``.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (characters),
    ``n_tokens`` and ``n_crossing`` (how many of them cross a boundary).
    """
    shared = SharedEncoder(docs, rank_file, RankEncoder)
    counts = ("section", "start", "end", "n_tokens", "n_crossing")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.get()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(first, ROWS_AT_A_TIME)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                ids = encoder.encode(texts)
                found = [count_by_line(t, i, encoder.lengths) for t, i in zip(texts, ids, strict=True)]
                for f in found:
                    f["section"] = np.arange(len(f["start"]))
                owner = np.repeat(np.arange(len(found)), [len(f["start"]) for f in found])
                columns = [pa.array(np.concatenate([f[c] for f in found]), pa.int64()) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), *columns], ["doc_id", *counts]
                )

    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[doc_id].dataType), *(T.StructField(c, T.LongType()) for c in counts)]
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)

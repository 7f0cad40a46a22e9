"""Packing tokenised documents into training sequences, best fit decreasing.

Every document's ids, ended by a separator id, are first cut into full windows
and one rest. The rests are packed longest first: each goes to the open sequence
with the least room that still holds it, found by a segment tree over the
remaining capacities, or else opens a new sequence.

Cutting needs only lengths, so the ids never leave the task that encoded them;
what is shuffled is one small row per piece. Pieces are dealt evenly to as many
packing tasks as adaptive execution finds worthwhile, and a task only keeps the
room left in its open sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.byte_bpe import ROWS_AT_A_TIME, RankEncoder, SharedEncoder

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 0


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree.

    Leaf ``capacity + c`` holds how many open sequences have room for exactly
    ``c`` ids, and every inner node the sum of its children.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        """Keep ``sequence`` open with ``room`` ids left; a full one is closed."""
        if room:
            self.sequences[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room for ``length``, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.sequences[room].pop(), room


def pieces(docs: DataFrame, rank_file: str, doc_id: str, text: str, length: int, separator: int) -> DataFrame:
    """Every document's ids, cut into full windows and a rest: one row per piece."""
    shared = SharedEncoder(docs, rank_file, RankEncoder)
    end = np.array([separator], "<u4")
    names = ("start", "length", "ids_crc32", "doc_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.get()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(first, ROWS_AT_A_TIME)
                owner, found = [], []
                for row, ids in enumerate(encoder.encode(rows.column("text").to_pylist())):
                    ids = np.concatenate([ids, end])
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        owner.append(row)
                        found.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), *columns], ["doc_id", *names]
                )

    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[doc_id].dataType), *(T.StructField(n, T.LongType()) for n in names)]
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    rank_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Place every id of every row of ``docs`` into sequences of at most ``length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` of the piece's unsigned 32-bit little-endian
    ids, ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. An
    empty or null text is its separator alone; repeated rows are packed as often
    as they occur.
    """
    cut = pieces(docs, rank_file, doc_id, text, length, separator)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenSequences(length)
        sequence = TaskContext.get().partitionId() << 32
        for rows in batches:
            placed = []
            for size in rows.column("length").to_pylist():
                found = opened.take(size) if size < length else None
                if found is None:
                    found = sequence, length
                    sequence += 1
                own, room = found
                placed.append((own, length - room))
                opened.put(own, room - size)
            where = [pa.array([p[k] for p in placed], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *where], schema.names)

    added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
    schema = T.StructType([*cut.schema.fields, *added])
    dealt = cut.repartition(F.xxhash64("doc_id", "start", "ids_crc32"))
    return dealt.sortWithinPartitions(F.desc("length"), "ids_crc32", "doc_id", "start").mapInArrow(run, schema)

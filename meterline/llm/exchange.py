"""Corpus-wide totals for the items of large blocks of documents.

Statistics such as word counts have too many keys to broadcast, and joining them
to every occurrence would shuffle the whole corpus several times. Here a scan
task first reduces a block of some 4 MB of text to its distinct keys. Only these
are shuffled, to tasks that each total one range of keys. The totals return as a
table partitioned by block, from which the next scan reads its block's part.

A key reaches its range once per block, however frequent it is, so no range is
hot. Blocks are named by file and row, hence a scan must read the same files
with the same settings each time; a block without its answer is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import stored
from meterline.llm.runs import Texts, distinct, texts_of

BLOCK_BYTES = 4 << 20
# Text whose keys one range totals, about.
SPAN_BYTES = 8 << 20
ROWS_AT_A_TIME = 256
SENT = "block string, span int, size int, keys binary, values binary"
# Removes what a query shuffled as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Block(NamedTuple):
    """Consecutive rows of one file: their columns and texts in small chunks."""

    name: str
    rows: pa.Table
    texts: list[Texts]


def placed(docs: DataFrame, text: str, columns: dict[str, Column], folder: str) -> DataFrame:
    """``columns`` and the text of ``docs``, with each row's place in its file.

    Rows that don't come straight from files are written to ``folder`` first.
    """
    place = F.concat_ws(":", "_metadata.file_path", F.col("_metadata.row_index").cast("string")).alias("place")
    wanted = [*(c.alias(name) for name, c in columns.items()), F.col(text).cast("binary").alias("text")]
    try:
        return docs.select(place, *wanted)
    except AnalysisException:
        kept = stored(docs.select(*wanted), folder, "docs")
        return kept.select(place, *columns, "text")


def span_count(rows: DataFrame) -> int:
    """Number of key ranges for the texts of ``rows``, so that a range fits in a task at any size."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SPAN_BYTES))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Gather the rows of a scan task into blocks; a block never spans two files."""
    held, size, file = [], 0, None

    def close() -> Block:
        rows = pa.Table.from_batches(held)
        name = f"{pd.util.hash_array(np.array([rows['place'][0].as_py()], object))[0]:016x}"
        texts = [t for batch in held for t in texts_of(batch.column("text"))]
        return Block(name, rows.drop_columns(["text", "place"]), texts)

    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(start, ROWS_AT_A_TIME)
            files = [place.rpartition(":")[0] for place in part.column("place").to_pylist()]
            edges = [0, *(k for k in range(1, len(files)) if files[k] != files[k - 1]), len(files)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if held and (files[low] != file or size >= BLOCK_BYTES):
                    yield close()
                    held, size = [], 0
                piece = part.slice(low, high - low)
                held.append(piece)
                size += piece.column("text").nbytes
                file = files[low]
    if held:
        yield close()


def _packed(values: np.ndarray) -> bytes:
    """Values byte by byte, so that bytes which are alike lie together, and compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, size).T).view(kind).ravel()


def send(block: str, keys: np.ndarray, values: np.ndarray, spans: int) -> pa.RecordBatch:
    """A block's ascending ``keys`` with a value each, cut into key ranges.

    Ranges without a key of the block are left out, so there are never more rows than keys.
    """
    edges = np.array([(k << 64) // spans for k in range(1, spans)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    parts = [(span, a, b) for span, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([block] * len(parts)),
            pa.array([span for span, _, _ in parts], pa.int32()),
            pa.array([b - a for _, a, b in parts], pa.int32()),
            # Differences of ascending keys have leading zeros.
            pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            pa.array([_packed(values[a:b]) for _, a, b in parts], pa.binary()),
        ],
        ["block", "span", "size", "keys", "values"],
    )


def totals(
    sent: DataFrame,
    total: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    kind: np.dtype,
    folder: str,
    name: str,
) -> DataFrame:
    """Answer every key of every block, and gather statistics about the keys.

    ``total(keys, index, values)`` gets the distinct keys of a range, and for all
    entries sent their position among the keys and their values. It returns one
    answer per entry and an array of counters. Answers are written to ``folder``
    by block. Returns the counters of each range.
    """

    def run(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_pylist()
        keys, values = (
            [_unpacked(data.as_py(), size, dtype) for data, size in zip(group[name], sizes, strict=True)]
            for name, dtype in (("keys", np.dtype(np.uint64)), ("values", kind))
        )
        keys = np.concatenate([np.cumsum(k, dtype=np.uint64) for k in keys])
        answers, counters = total(*distinct(keys), np.concatenate(values))
        cuts = np.cumsum([0, *sizes])
        return pa.table(
            {
                "block": group["block"],
                "span": group["span"],
                "size": group["size"],
                "answers": pa.array([_packed(answers[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                "counters": pa.array([counters.tolist()] + [None] * (len(sizes) - 1), pa.list_(pa.float64())),
            }
        )

    answered = sent.groupBy("span").applyInArrow(
        run, "block string, span int, size int, answers binary, counters array<double>"
    )
    path, conf = f"{folder}/{name}", sent.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        answered.repartition("block").write.partitionBy("block").parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return sent.sparkSession.read.schema("counters array<double>").parquet(path).filter("counters is not null")


def answers(folder: str, name: str, block: str, kind: np.dtype) -> np.ndarray:
    """The answers to a block's keys, in the order of the keys; the block must have sent some."""
    store, root = fs.FileSystem.from_uri(f"{folder}/{name}/block={block}")
    table = pyarrow.dataset.dataset(root, filesystem=store, format="parquet").to_table(["span", "size", "answers"])
    parts = sorted(zip(*(table[c].to_pylist() for c in ("span", "size", "answers")), strict=True))
    return np.concatenate([_unpacked(data, size, kind) for _, size, data in parts])

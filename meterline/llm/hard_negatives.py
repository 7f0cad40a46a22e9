"""Hard negatives for contrastive training, searched in a multiway hyperplane tree.

An anchor's positives are the rows of its own label with the highest scores. The
hard negatives of a positive are rows of other labels that score almost as high.
A score is the inner product of two vectors whose components are scaled and
rounded down to whole numbers, so it is exact.

1. A tree is fitted on a bounded sample. Each node has up to ``FANOUT`` split
   points, and a vector belongs to the child of the nearest one. Every row is
   placed in a leaf this way, and each split point then stores the smallest and
   largest distance from it to the rows below each of its siblings.
2. A window of scores is a ring of distances around the query. A child is passed
   over when, for any split point, the distances that the ring allows don't meet
   the stored range. What is left are whole leaves, which are compared exactly.
3. Leaves are cut into blocks of at most ``BLOCK_ROWS`` rows and ``BLOCK_QUERIES``
   queries. A task returns no more than the wanted number of rows per window, and
   the best of all tasks remain.

Distances need vectors of one length, so each gets one more component that fills
it up to the largest; a query has 0 there, which leaves inner products as they are.

Of rows with equal vectors and labels, only those with the smallest ids can be
among the first few, and only they are searched. A vector that repeats in a large
part of all rows therefore fills no task, and no result is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import run_folder
from meterline.llm.components import stored
from meterline.operators.relational import first_per_key

POSITIVES = NEGATIVES = 5
# Negatives score at least this share of their positive.
LEAST_PERCENT = 80
SCALE = 256
# Components of all vectors in the tree's sample at most; the driver and each task hold them.
SAMPLE_COMPONENTS = 1 << 20
FANOUT, LEAF_ROWS = 12, 4096
BLOCK_ROWS, BLOCK_QUERIES = 1 << 15, 1 << 14
# Queries that a task compares with a block at once.
TILE = 128
# Squared length that a vector must stay below, so that scores fit into 64 bits, also times 100.
LONGEST = 2.0**55

_MATCHES = "query long, anchor_id long, slot int, positive_id long, positive_score long, id long, score long"


class Node(NamedTuple):
    """Split points, what lies below each (a node, or a leaf as its complement), and the node's first range."""

    points: np.ndarray
    below: list[int]
    first: int


class Tree:
    """Split points of a sample, and distances from each of them to the rows below its siblings."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_rows: int):
        self.longest = longest
        self.nodes: list[Node] = []
        self.leaves = self.cells = 0
        self.root = self._split(self.filled(sample), leaf_rows, np.random.default_rng(7))
        self.near, self.far = np.full(self.cells, np.inf), np.full(self.cells, -np.inf)

    def filled(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component, which gives all of them the length ``longest``."""
        rest = self.longest**2 - np.square(vectors).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    @staticmethod
    def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Distance of every row to every point."""
        squares = np.square(rows).sum(axis=1)[:, None] + np.square(points).sum(axis=1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(squares, 0))

    def _split(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        points = rows[rng.integers(len(rows), size=1)]
        while len(rows) > leaf_rows and len(points) < FANOUT:
            apart = self.distances(rows, points).min(axis=1)
            if apart.max() <= 1e-6 * self.longest:
                break
            points = np.vstack([points, rows[apart.argmax()]])
        if len(points) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        number, nearest = len(self.nodes), self.distances(rows, points).argmin(axis=1)
        self.nodes.append(Node(points, [], self.cells))
        self.cells += len(points) ** 2
        self.nodes[number].below.extend(
            self._split(rows[nearest == k], leaf_rows, rng) if (nearest == k).any() else self._leaf()
            for k in range(len(points))
        )
        return number

    def _leaf(self) -> int:
        self.leaves += 1
        return ~(self.leaves - 1)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each vector, and the distances met on the way: smallest and largest by cell."""
        rows, leaf = self.filled(vectors), np.zeros(len(vectors), np.int32)
        near, far = np.full(self.cells, np.inf), np.full(self.cells, -np.inf)
        work = [(self.root, np.arange(len(vectors)))]
        while work:
            number, at = work.pop()
            if number < 0:
                leaf[at] = ~number
                continue
            node = self.nodes[number]
            apart = self.distances(rows[at], node.points)
            nearest = apart.argmin(axis=1)
            for k, below in enumerate(node.below):
                if len(own := apart[nearest == k]):
                    cells = slice(node.first + k, node.first + len(node.below) ** 2, len(node.below))
                    near[cells], far[cells] = own.min(axis=0), own.max(axis=0)
                    work.append((below, at[nearest == k]))
        return leaf, near, far

    def visits(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows scoring between ``low`` and ``high``, each with its queries."""
        squares = np.square(queries).sum(axis=1) + self.longest**2
        slack = 1e-6 * self.longest
        inner = np.sqrt(np.maximum(squares - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2.0 * low, 0)) + slack
        queries = np.column_stack([queries, np.zeros(len(queries))])
        work = [(self.root, np.flatnonzero(low <= high))]
        while work:
            number, at = work.pop()
            if number < 0:
                yield ~number, at
                continue
            node = self.nodes[number]
            size = len(node.below)
            apart = self.distances(queries[at], node.points)
            least = np.maximum(apart - outer[at, None], inner[at, None] - apart)[:, :, None]
            most = (apart + outer[at, None])[:, :, None]
            cells = slice(node.first, node.first + size**2)
            near, far = self.near[cells].reshape(size, size), self.far[cells].reshape(size, size)
            met = ((far >= least) & (near <= most)).all(axis=1)
            work.extend((below, at[met[:, k]]) for k, below in enumerate(node.below) if met[:, k].any())


def matrix(values: pa.Array | pa.ChunkedArray, components: int) -> np.ndarray:
    """Whole-number vectors from their bytes; shorter ones end with zeros."""
    joined = b"".join(value.ljust(4 * components, b"\0") for value in values.to_pylist())
    return np.frombuffer(joined, "<i4").reshape(-1, components)


def _whole_numbers(scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of whole numbers as bytes, with their squared lengths; overlong ones are left out."""
    for batch in batches:
        vectors = batch.column("vector")
        counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *counts])
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
        values = np.clip(values, -(2.0**31) + 1, 2.0**31 - 1)
        size = np.zeros(len(counts))
        if len(values):
            size[counts > 0] = np.add.reduceat(np.square(values), bounds[:-1][counts > 0])
        packed = values.astype("<i4").tobytes()
        parts = [packed[4 * low : 4 * high] for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        out = pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(parts, pa.binary()), pa.array(size)], ["id", "label", "anchor", "vector", "size"]
        )
        yield out.filter(pa.array(size < LONGEST))


def _exact(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in the quickest type in which inner products stay exact."""
    return vectors.astype(np.float32 if longest**2 < 2**24 else np.float64 if longest**2 < 2**53 else np.int64)


def best_in_block(rows: dict[str, np.ndarray], queries: dict[str, np.ndarray], same: bool, count: int) -> Iterator[tuple]:
    """For each query and window, the ``count`` best rows of a block, as (query, slot, row, score) arrays.

    ``queries`` has ``low`` and ``high`` with a column for each window.
    """
    for first in range(0, len(queries["id"]), TILE):
        tile = {name: values[first : first + TILE] for name, values in queries.items()}
        scores = tile["vector"] @ rows["vector"].T
        allowed = (tile["label"][:, None] == rows["label"]) == same
        allowed &= (scores >= tile["low"].min(axis=1)[:, None]) & (tile["id"][:, None] != rows["id"])
        query, row = np.nonzero(allowed)
        score = scores[query, row].astype(np.int64)
        order = np.lexsort((rows["id"][row], -score, query))
        query, row, score = query[order], row[order], score[order]
        for slot in range(tile["low"].shape[1]):
            inside = (score >= tile["low"][query, slot]) & (score <= tile["high"][query, slot])
            found = query[inside]
            kept = np.arange(len(found)) - np.searchsorted(found, found) < count
            yield found[kept] + first, slot, row[inside][kept], score[inside][kept]


class Index(NamedTuple):
    """Placed rows with their blocks, and what routes queries to them."""

    rows: DataFrame
    tree: Tree
    blocks: dict[int, range]
    sample: dict[str, np.ndarray]
    components: int


def build_index(rows: DataFrame, folder: str, copies: int) -> Index:
    """Fit a tree on a sample of ``rows`` (``id``, ``label``, ``vector``, ``size``) and place all rows in it.

    Of equal vectors with one label, those with the ``copies`` smallest ids are placed.
    """
    total, longest, size = rows.agg(F.count("*"), F.sqrt(F.max("size")), F.max(F.length("vector"))).first()
    components = max(1, size // 4)
    wanted = max(FANOUT, SAMPLE_COMPONENTS // components)
    drawn = F.pmod(F.xxhash64("id", "label", "vector"), F.lit(total))
    # Few more than wanted pass the filter, so tasks don't send more than that in all.
    sample = rows.filter(drawn < 1.1 * wanted + 100).orderBy(drawn, "id").limit(wanted).select("id", "label", "vector")
    sample = sample.distinct().toArrow()
    known = {name: sample.column(name).to_numpy() for name in ("id", "label")}
    known["vector"] = _exact(matrix(sample.column("vector"), components), longest)
    leaf_rows = max(8, LEAF_ROWS * len(sample) // total)
    tree = Tree(known["vector"].astype(float), longest, leaf_rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _, _ = tree.place(matrix(batch.column("vector"), components).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = tree.near.copy(), tree.far.copy()
        for batch in batches:
            _, low, high = tree.place(matrix(batch.column("vector"), components).astype(float))
            near, far = np.minimum(near, low), np.maximum(far, high)
        cells = np.flatnonzero(far >= near)
        yield pa.RecordBatch.from_pydict({"cell": cells, "near": near[cells], "far": far[cells]})

    least = Window.partitionBy("vector", "label").orderBy("id")
    first = rows.select("id", "label", "vector", F.dense_rank().over(least).alias("copy")).filter(F.col("copy") <= copies)
    first = first.drop("copy").dropDuplicates(["vector", "label", "id"])
    leaves = stored(first.mapInArrow(placed, "id long, label long, vector binary, leaf int"), folder, "placed")
    ranges = leaves.select("vector").mapInArrow(met, "cell long, near double, far double")
    for cell, near, far in ranges.groupBy("cell").agg(F.min("near"), F.max("far")).collect():
        tree.near[cell], tree.far[cell] = near, far
    blocks, number = {}, 0
    for leaf, count in leaves.groupBy("leaf").count().collect():
        blocks[leaf] = range(number, number + math.ceil(count / BLOCK_ROWS))
        number = blocks[leaf].stop
    numbered = leaves.sparkSession.createDataFrame(
        [(leaf, own.start, len(own)) for leaf, own in blocks.items()], "leaf int, first int, blocks int"
    )
    dealt = leaves.join(F.broadcast(numbered), "leaf").select(
        "id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).cast("int").alias("block")
    )
    return Index(dealt, tree, blocks, known, components)


def search(index: Index, queries: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each query and window, among rows of the ``same`` label or of others.

    ``queries`` has ``query`` (a number of its own), ``id``, ``label``, ``vector`` and ``windows``: an
    array of ``id`` (handed on as ``positive_id``) and the scores ``low`` and ``high``, inclusive.
    """
    tree, sample, components = index.tree, index.sample, index.components
    parts = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    send = queries.sparkSession.sparkContext.broadcast((tree, sample, index.blocks))

    def unpacked(table: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
        found = {name: table.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label")}
        found["vector"] = _exact(matrix(table.column("vector"), components), tree.longest)
        if "windows" in table.schema.names:
            windows = table.column("windows").to_pylist()
            slots = max((len(own) for own in windows), default=0) or 1
            # Windows that a query doesn't have are empty.
            found["low"], found["high"] = np.full((len(windows), slots), 1 << 62), np.full((len(windows), slots), -1 << 62)
            for k, own in enumerate(windows):
                found["low"][k, : len(own)] = [window["low"] for window in own]
                found["high"][k, : len(own)] = [window["high"] for window in own]
        return found

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sample, blocks = send.value
        for batch in batches:
            found = unpacked(batch)
            # Enough rows of the sample in a window show that nothing below them is wanted.
            for query, slot, _, score in list(best_in_block(sample, found, same, count)):
                full = np.arange(len(query)) - np.searchsorted(query, query) == count - 1
                found["low"][query[full], slot] = score[full]
            low, high = found["low"].min(axis=1), found["high"].max(axis=1)
            visited: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for leaf, at in tree.visits(found["vector"].astype(float), low, high):
                for k in at.tolist():
                    visited[k].extend(blocks.get(leaf, ()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visited, pa.list_(pa.int32()))], [*batch.schema.names, "blocks"])

    def compared(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found, known = unpacked(asked), unpacked(rows)
        windows, numbers = asked.column("windows").to_pylist(), asked.column("query").to_numpy()
        out = {name: [] for name in schema_names}
        for query, slot, row, score in best_in_block(known, found, same, count):
            own = [windows[k][slot] for k in query.tolist()]
            columns = (
                numbers[query], found["id"][query], np.full(len(query), slot, np.int32),
                [w["id"] for w in own], [w["high"] for w in own], known["id"][row], score,
            )
            for name, values in zip(schema_names, columns, strict=True):
                out[name].extend(values)
        return pa.table({name: pa.array(values, pa.int32() if name == "slot" else pa.int64()) for name, values in out.items()})

    schema_names = [field.split()[0] for field in _MATCHES.split(", ")]
    part = F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int")
    kinds = "query long, id long, label long, vector binary, windows array<struct<id: long, low: long, high: long>>"
    asked = queries.select("query", "id", "label", "vector", "windows").mapInArrow(routed, f"{kinds}, blocks array<int>")
    asked = asked.select("query", "id", "label", "vector", "windows", F.explode("blocks").alias("block"), part.alias("part"))
    rows = index.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    matches = rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(compared, _MATCHES)
    best = Window.partitionBy("query", "slot").orderBy(F.col("score").desc(), "id")
    return matches.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    scale: int = SCALE,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of up to ``positives`` positives of every anchor.

    ``anchors`` is a condition on the rows of ``vectors``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``. Higher scores come
    first, and smaller ids among equal ones. A negative scores from ``LEAST_PERCENT`` of its positive up
    to the same; positives with fewer such rows have fewer negatives.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part, nor
    do vectors so long that scores would exceed 64 bits. Shorter vectors are read as ending with
    zeros. Rows repeated as a whole count once, and no row is a positive of an anchor with its own id.
    """
    folder = run_folder(vectors.sparkSession, "hard_negatives")
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    chosen = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.when(whole, F.col(vector).cast("array<double>")).alias("vector"),
    ).dropna()
    rows = chosen.mapInArrow(partial(_whole_numbers, scale), "id long, label long, anchor boolean, vector binary, size double")
    rows = stored(rows, folder, "rows")
    if rows.isEmpty():
        return _named(vectors.sparkSession.createDataFrame([], f"{_MATCHES}, rank int"))
    index = build_index(rows, folder, max(positives + 1, negatives))
    queries = rows.filter("anchor").select("id", "label", "vector").distinct()
    queries = queries.withColumn("query", F.xxhash64("id", "label", "vector"))

    anything = F.struct(F.lit(None).cast("long").alias("id"), F.lit(-1 << 62).alias("low"), F.lit(1 << 62).alias("high"))
    alike = stored(search(index, queries.withColumn("windows", F.array(anything)), True, positives), folder, "positives")
    least = F.expr(f"({LEAST_PERCENT} * score + 99) div 100")
    window = F.struct("id", least.alias("low"), F.col("score").alias("high"))
    windows = alike.filter("score >= 0").groupBy("query").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    return _named(search(index, queries.join(windows, "query"), False, negatives))


def _named(matches: DataFrame) -> DataFrame:
    return matches.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

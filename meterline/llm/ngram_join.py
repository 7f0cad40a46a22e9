"""Near-duplicate texts: a Jaccard join on word n-grams with signature trees.

Two texts link when the sets of their distinct n-word shingles have a Jaccard
similarity of at least a threshold. The join returns one row per document with
its group, never all pairs of a group.

1. Texts with equal shingle sets are one *set*; only one copy takes part.
2. Sets that agree on any of 50 bands of four min-hashes fall into one cluster.
   Two sets at a similarity of 0.75 miss each other with a chance of 5e-9, and
   more similar ones with less.
3. The sets of a cluster travel once to the task that joins them. It builds a
   signature tree: leaves are the sets' token bitmaps, and every inner node
   holds the OR of its children's bitmaps and the range of their sizes. A dual
   traversal from the root drops node pairs whose largest possible overlap is
   too small. The pairs left at the leaves are compared exactly, except where
   their sets are connected already, so a task emits fewer links than sets.
4. Clusters larger than ``BLOCK`` sets are cut into blocks, and each pair of
   blocks is a task of its own, so that no group has to fit into one task.

Texts without a word have an empty set and link with nothing. Repeated rows and
repeated or null ids are ordinary rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import run_folder
from meterline.llm.components import components, stored
from meterline.llm.runs import mix, shingle_sets, texts_of, words
from meterline.operators.relational import bounded_broadcast, first_per_key

WORDS_PER_SHINGLE = 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
BANDS, BAND_ROWS = 50, 4
# Sets of a cluster that one task compares with one another at most, about.
BLOCK = 2048
# Keys that are sent to every task at most, so that texts needn't be shuffled to meet them
# (about 40 bytes each); beyond that, both sides are.
BROADCAST_KEYS = 4_000_000
# Children of an inner node of a signature tree.
FANOUT = 8

_random = np.random.Generator(np.random.PCG64(50_004))
_FLIPS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BAND_ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per set and band; all sets must have elements."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        rows = range(band * BAND_ROWS, (band + 1) * BAND_ROWS)
        low = np.stack([np.minimum.reduceat((joined ^ _FLIPS[k]) * _FACTORS[k], starts) for k in rows])
        keys[:, band] = mix((low * _BAND_FACTORS).sum(axis=0, dtype=np.uint64) + np.uint64(band))
    return keys


def _set_id(shingles: np.ndarray) -> int:
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            sets = shingle_sets(words(texts), WORDS_PER_SHINGLE)
            full = [s for s in sets if len(s)]
            keys = _band_keys(full).view(np.int64).ravel() if full else np.zeros(0, np.int64)
            bounds = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)]).astype(np.int32)
            rows = batch.slice(texts.first, texts.rows)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("row_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys)),
                ],
                ["doc_id", "row_key", "n_shingles", "set_id", "bands"],
            )


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(words(texts), WORDS_PER_SHINGLE)]
            rows = batch.slice(texts.first, texts.rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("set_id"), rows.column("cluster"), pa.array(sets, pa.binary())],
                ["set_id", "cluster", "shingles"],
            )


class SignatureTree:
    """Token bitmaps of shingle sets, OR-combined level by level, with size ranges.

    ``levels[0]`` describes the sets themselves and the last level at most
    ``FANOUT`` nodes. ``spare`` is how many more tokens than bits a set below a
    node may have, since two tokens can share a bit.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(16 * np.median(sizes))), 9, 16))
        flags = np.zeros((len(sets), bits), bool)
        for row, shingles in zip(flags, sets, strict=True):
            row[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
        bitmaps = np.packbits(flags, axis=1).view(np.uint64)
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > FANOUT:
            bitmaps, low, high, spare = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, starts, axis=0),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.maximum.reduceat(spare, starts),
                )
            )

    def _possible(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether any set below ``left`` can link with any below ``right``."""
        bitmaps, low, high, spare = self.levels[level]
        fits = (100 * high[left] >= PERCENT * low[right]) & (100 * high[right] >= PERCENT * low[left])
        fits[fits] = self._overlap(bitmaps, spare, left[fits], right[fits]) * (100 + PERCENT) >= PERCENT * (
            low[left[fits]] + low[right[fits]]
        )
        return fits

    @staticmethod
    def _overlap(bitmaps: np.ndarray, spare: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common = np.empty(len(left), np.int64)
        step = max(1, (1 << 20) // bitmaps.shape[1])
        for k in range(0, len(left), step):
            both = bitmaps[left[k : k + step]] & bitmaps[right[k : k + step]]
            common[k : k + step] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        return common + np.minimum(spare[left], spare[right])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may link, from a dual traversal of the tree with itself."""
        top = len(self.levels) - 1
        count = len(self.levels[top][0])
        left, right = np.triu_indices(count)
        work = [(top, left, right)]
        while work:
            level, left, right = work.pop()
            if level == 0:
                left, right = left[left < right], right[left < right]
            kept = self._possible(level, left, right)
            left, right = left[kept], right[kept]
            if level == 0:
                yield left, right
                continue
            below = len(self.levels[level - 1][0])
            child = np.arange(FANOUT)
            for k in range(0, len(left), 4096):
                a = (left[k : k + 4096, None, None] * FANOUT + child[:, None]) + 0 * child
                b = (right[k : k + 4096, None, None] * FANOUT + child) + 0 * child[:, None]
                a, b = a.ravel(), b.ravel()
                inside = (a < below) & (b < below) & (a <= b)
                work.append((level - 1, a[inside], b[inside]))


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``: at most one link fewer than sets."""
    order = sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])))
    placed = [sets[k] for k in order]
    group = np.arange(len(sets))
    links = []

    def compare(a: int, b: int) -> None:
        common = len(np.intersect1d(placed[a], placed[b], assume_unique=True))
        if 100 * common >= PERCENT * (len(placed[a]) + len(placed[b]) - common):
            links.append((order[a], order[b]))
            group[group == group[b]] = group[a]

    for k in range(1, len(sets)):
        compare(k - 1, k)
    if (group == group[0]).all():
        return links
    for left, right in SignatureTree(placed).pairs():
        while len(left):
            apart = group[left] != group[right]
            left, right = left[apart], right[apart]
            for a, b in zip(left[:256].tolist(), right[:256].tolist(), strict=True):
                if group[a] != group[b]:
                    compare(a, b)
            left, right = left[256:], right[256:]
    return links


def _join_block(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["set_id"].to_numpy()
    found = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})


def _clusters(signatures: DataFrame, folder: str) -> DataFrame:
    """Sets that share a band with another set, and the cluster each belongs to."""
    sets = first_per_key(signatures.filter("n_shingles > 0").select("set_id", "bands"), ["set_id"], [F.col("set_id")])
    dealt = sets.select("set_id", F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.min("set_id").alias("src"), F.max("set_id").alias("top"))
    links = dealt.join(shared.filter("src < top"), "band").filter("set_id <> src")
    return components(links.select("src", F.col("set_id").alias("dst")).distinct(), f"{folder}/clusters")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of near-duplicate texts of every row of ``docs``.

    Returns ``doc_id``, ``n_shingles`` (size of the text's shingle set),
    ``component_id`` (smallest id that links lead to, the row's own included),
    ``group_key`` (the same for all rows of a group, null for texts without a
    word), ``row_key`` (hash of id and text, which tells rows apart) and
    ``first_key``, the ``row_key`` of the group's row with the smallest id.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).cast("binary").alias("text")
    )
    id_type = texts.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("row_key", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_id", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    signatures = stored(texts.mapInArrow(_describe, schema), folder, "signatures")
    clusters = _clusters(signatures, folder)

    # One text for each clustered set, then the set itself. Copies are reduced before
    # the shuffle, so a text that repeats very often fills no task.
    chosen = stored(
        signatures.groupBy("set_id")
        .agg(F.min("row_key").alias("row_key"))
        .join(clusters, F.col("set_id") == F.col("node"))
        .select("set_id", "row_key", F.col("component").alias("cluster")),
        folder,
        "chosen",
    )
    payloads = (
        texts.select("row_key", "text")
        .join(bounded_broadcast(chosen, BROADCAST_KEYS), "row_key")
        .select("set_id", "cluster", "text")
        .mapInArrow(_payloads, "set_id long, cluster long, shingles binary")
    )
    payloads = first_per_key(payloads, ["set_id"], [F.col("cluster")])
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tasks = (
        payloads.join(sizes, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    links = (
        tasks.select("cluster", "low", "high", "set_id", "shingles")
        .groupBy("cluster", "low", "high")
        .applyInPandas(_join_block, "src long, dst long")
    )
    groups = components(links, f"{folder}/groups")

    rows = signatures.drop("bands").join(groups, F.col("set_id") == F.col("node"), "left")
    rows = rows.withColumn("group_key", F.expr("if(n_shingles > 0, coalesce(component, set_id), null)"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    least = (
        rows.filter("group_key is not null")
        .groupBy("group_key")
        .agg(F.min("doc_id").alias("least_id"), F.min(first)["row_key"].alias("first_key"))
    )
    return rows.join(least, "group_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "doc_id").alias("component_id"),
        "group_key",
        "row_key",
        "first_key",
    )


def row_key(doc_id: str, text: str) -> Column:
    """Hash of id and text, which tells rows with equal or null ids apart."""
    return F.xxhash64(doc_id, text)


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    Rows without a word are all kept. Columns stay as they are.
    """
    groups = near_duplicate_groups(docs, doc_id, text).filter("group_key is not null")
    groups = stored(groups.select("row_key", "first_key"), run_folder(docs.sparkSession, "near_duplicates"), "rows")
    others = groups.filter("row_key <> first_key").select(F.col("row_key").alias("_other")).distinct()
    own = row_key(doc_id, text)
    kept = docs.join(bounded_broadcast(others, BROADCAST_KEYS), own == F.col("_other"), "left_anti")
    # Rows that repeat as a whole share their key, so one of them has to be chosen.
    repeated = groups.filter("row_key = first_key").groupBy(F.col("row_key").alias("_repeated")).count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated.select("_repeated"), BROADCAST_KEYS)
    copies = kept.join(repeated, own == F.col("_repeated"))
    once = first_per_key(copies, ["_repeated"], [F.col(doc_id)]).select(docs.columns)
    return kept.join(repeated, own == F.col("_repeated"), "left_anti").unionByName(once)

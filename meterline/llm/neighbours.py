"""Rows in order, each seen together with the row after it, without one global sort task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_with_next(
    docs: DataFrame,
    function: Callable[[Iterator[tuple[int | None, str, bool]]], Iterator[pa.RecordBatch]],
    schema: T.StructType,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply ``function`` to ranges of ``docs`` in ascending order of a whole-number id.

    ``function`` gets the rows of a range as (id, text, last); the final one, with
    ``last`` true, is the first row of the next range and only there to follow
    its predecessor. After the last range comes the first row of all. Null ids
    come first, rows with equal ids are ordered by their texts, and a null text
    is empty.

    The ranges are cut at quantiles of the ids. Only those and the first id of
    each range, a few numbers per shuffle partition, reach the caller.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"))
    points = F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10 * parts)
    cuts = np.unique(np.array(ids.agg(points).first()[0] or [], np.int64))

    @F.arrow_udf(T.IntegerType())
    def range_of(column: pa.Array) -> pa.Array:
        values = column.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, values, "right").astype(np.int32))

    firsts = ids.distinct().groupBy(range_of("doc_id").alias("part")).agg(F.min(F.struct("doc_id")).alias("first"))
    firsts = sorted((row.part, row.first.doc_id) for row in firsts.collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(column: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, column.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")
        rows = [[part, before[i]] if i in before else [part] for part, i in zip(own.tolist(), column.to_pylist(), strict=True)]
        return pa.array(rows, pa.list_(pa.int32()))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = rows.select("doc_id", "text", F.posexplode(places("doc_id")).alias("last", "part"))
    dealt = dealt.repartition(parts, "part").sortWithinPartitions("part", "last", "doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        held = next(rows, None)
        while held is not None:
            part = held[3]

            def one_range() -> Iterator[tuple[int | None, str, bool]]:
                nonlocal held
                while held is not None and held[3] == part:
                    row, held = held, next(rows, None)
                    yield row[0], row[1], bool(row[2])
                    if row[2]:
                        break
                while held is not None and held[3] == part:
                    held = next(rows, None)

            yield from function(one_range())

    return dealt.select("doc_id", "text", "last", "part").mapInArrow(run, schema)

"""Connected components of a table of links, and tables kept between steps.

Both work on DataFrames alone: no link, node or component passes through the
driver program, and a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``frame`` below the run's shared ``folder`` and read it back.

    This cuts the lineage with files that outlive any executor.
    """
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _hooked(links: DataFrame, keep_center: bool) -> DataFrame:
    """Hang every ``dst`` (and the centre ``src``) on the smallest node around ``src``."""
    least = links.groupBy("src").agg(F.min("dst").alias("low"))
    least = least.select("src", F.least("src", "low").alias("low"))
    around = links.join(least, "src")
    if keep_center:
        around = around.select("dst", "low").union(least.select("src", "low"))
    else:
        around = around.filter("dst > src").select("dst", "low")
    return around.toDF("src", "dst").filter("src <> dst").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """Component of every node of ``links`` (columns ``src``, ``dst``): its smallest node.

    Returns ``node`` and ``component``; nodes without a link to another are left
    out. Each round first hangs larger neighbours and then smaller ones on the
    smallest node in reach, until the links no longer change. The number of
    rounds grows with the logarithm of the longest path.
    """
    spark: SparkSession = links.sparkSession
    links = stored(links.select("src", "dst").filter("src <> dst"), folder, "links")
    before, turn = None, 0
    while True:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _hooked(both, keep_center=False)
        down = large.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        links = stored(_hooked(down, keep_center=True), folder, f"links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
    nodes = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.union(links.select("dst", "dst").distinct()).toDF("node", "component")

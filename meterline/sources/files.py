"""File layouts: evenly split copies and day-partitioned, vendor-clustered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import run_folder
from meterline.sources.tables import release_name

_SHARE = "share_of_copy"
_JOIN_PARTS = "spark.sql.unionOutputPartitioning"


def write_repartitioned(df: DataFrame, path: str, n: int = 4, mode: str = "errorifexists") -> DataFrame:
    """Write ``path`` as exactly ``n`` Parquet files of near-equal row counts.

    Every task first deals its rows out in turn to ``n`` compressed shares, whatever
    the keys. Each file is then written from its own share, so that no
    task receives a large part of the table uncompressed over the network.
    ``mode="overwrite"`` replaces a folder the caller owns. Returns a scan of
    the written copy, so later questions read the files.
    """
    spark, shares = df.sparkSession, f"{run_folder(df.sparkSession, 'even_shares')}/rows"
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    share = F.pmod(row_in_task + F.spark_partition_id(), F.lit(n)).cast("int")
    df.withColumn(_SHARE, share).write.partitionBy(_SHARE).parquet(shares)
    dealt = spark.read.schema(T.StructType([*df.schema.fields, T.StructField(_SHARE, T.IntegerType())])).parquet(shares)
    files = [dealt.where(F.col(_SHARE) == k).drop(_SHARE).coalesce(1) for k in range(n)]
    joined = spark.conf.get(_JOIN_PARTS, "true")
    # Else Spark would put the single parts of all shares together into one.
    spark.conf.set(_JOIN_PARTS, "false")
    try:
        reduce(DataFrame.unionAll, files).write.mode(mode).parquet(path)
    finally:
        spark.conf.set(_JOIN_PARTS, joined)
    # The shares of this run are no longer needed.
    spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(shares)
    return spark.read.parquet(path)


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    ts: str,
    cluster_by: list[str],
    table: str | None = None,
    spread_by: list[str] | None = None,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` partitioned by ``day`` = UTC date of ``ts``, sorted by ``cluster_by`` within files.

    Rows are range-partitioned on (day, cluster keys, spread keys), so one
    busy day is spread over several tasks and files instead of landing in a
    single task; every file is sorted by the cluster keys, which lets the
    Parquet reader skip row groups by their min/max statistics. A filter on
    ``day`` prunes whole folders. With a ``table`` name the copy is also
    registered in the catalog, which records its partitions, so a filtered
    read lists only the matching day folders instead of every folder.

    ``partitions`` is the number of writing tasks; by default the larger of
    the cluster's parallelism and its shuffle partition setting, so that the
    many day folders are written in parallel rather than by a few tasks that
    adaptive execution would otherwise merge small inputs into.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread_by = spread_by or [ts]
    dated = df.withColumn("day", F.to_date(F.col(ts)))
    writer = (
        dated.repartitionByRange(partitions, "day", *cluster_by, *spread_by)
        .sortWithinPartitions("day", *cluster_by)
        .write.mode(mode)
        .partitionBy("day")
        .format("parquet")
        .option("path", path)
    )
    if table:
        release_name(df.sparkSession, table)
        writer.saveAsTable(table)
        return df.sparkSession.table(table)
    writer.save()
    return df.sparkSession.read.parquet(path)

"""A rides table kept in step with a paged listing that grows at its end.

Each run reads on from the page where the last one ended, since that page may have
filled up meanwhile, and loads the rides behind the last one it knows. A run's rides
are one partition of the table. They count once the run's end is noted in
``progress``; a run that fails before leaves a partition that nobody reads and the
next run replaces. So every ride is loaded once. One run at a time may load a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.plans.rides import numbered_rides
from meterline.sources.replace import read_if_stored, replace_partitions

RUN = "load_run"
PROGRESS = T.StructType([T.StructField(RUN, T.IntegerType()), T.StructField("page", T.LongType()), T.StructField("ride_no", T.IntegerType())])


def progress(spark: SparkSession, path: str) -> DataFrame:
    """The finished runs that loaded rides, each with the last ride that it loaded."""
    return read_if_stored(spark, f"{path}/progress", PROGRESS)


def stored_rides(spark: SparkSession, path: str) -> DataFrame:
    """All rides loaded so far, with their place in the listing and the run that loaded them."""
    rides = spark.read.parquet(f"{path}/rides")
    loaded = rides.where(F.col(RUN) <= progress(spark, path).agg(F.max(RUN)).scalar())
    return loaded.select("page", "ride_no", RUN, *(c for c in rides.columns if c not in ("page", "ride_no", RUN)))


def sync_rides(spark: SparkSession, pages_from: Callable[[int], DataFrame], path: str, first_page: int = 1) -> int:
    """Load the rides listed since the last run into the table at ``path``; return how many.

    ``pages_from`` returns the listing's pages from a number on, as ``page_no`` and
    ``body``. It is only asked for pages that can hold new rides.
    """
    last = progress(spark, path).orderBy(F.desc(RUN)).first()
    run, page, ride_no = (last[RUN] + 1, last["page"], last["ride_no"]) if last else (1, first_page, 0)
    new = numbered_rides(pages_from(page)).where((F.col("page") > page) | (F.col("ride_no") > ride_no))
    loaded = replace_partitions(new.withColumn(RUN, F.lit(run)), f"{path}/rides", RUN, [run])
    if loaded:
        rows = spark.read.parquet(f"{path}/rides").where(F.col(RUN) == run)
        end = rows.agg(F.max(F.struct("page", "ride_no")).alias("end")).select(F.lit(run).alias(RUN), "end.*")
        end.write.mode("append").parquet(f"{path}/progress")
    return loaded

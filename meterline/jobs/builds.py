"""Named warehouse builds over raw tables, and small trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import configure, table_folder
from meterline.jobs.trips import RANKING_ZONES
from meterline.plans import trips, warehouse
from meterline.sources.raw import read_table

# Rows a trial run keeps.
TRIAL_ROWS = 100


def taxi_warehouse_build(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Build the trip warehouse from ``raw`` tables in its own folder; one row per model."""
    folder = table_folder(configure(spark), "taxi_warehouse")
    return warehouse.build_taxi_warehouse(spark, raw, folder, ranking_zones=RANKING_ZONES)


def shop_warehouse_build(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Build the shop views and marts from ``raw`` tables, checks first; one row per model."""
    return warehouse.build_shop_warehouse(spark, raw, table_folder(configure(spark), "shop_warehouse"))


def trial_run_limit(spark: SparkSession, folder: str, enabled: bool = True, n: int = TRIAL_ROWS) -> DataFrame:
    """Staged green trips, capped at ``n`` rows when the trial-run switch is on."""
    configure(spark)
    staged = trips.stage_green_trips(read_table(spark, folder, "green_tripdata"))
    capped = staged.limit(n) if enabled else staged
    return capped.select("tripid", "pickup_datetime", F.col("total_amount"))

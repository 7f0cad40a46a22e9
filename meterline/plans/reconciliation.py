"""Where every raw trip row went on its way into the trip fact, with the money involved.

A row is left out because it names no vendor (``no_vendor``), because staging keeps
another row of its vendor and pickup time (``repeated``), or because an end of the
trip lies in no known zone (``unknown_zone``). All others are ``kept``. Rows are
told apart by the file they were read from and their place in it, so identical rows
each count, and no copy of the raw tables is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import MONEY, to_money
from meterline.operators.relational import join_dimension_roles, union_tagged
from meterline.plans.trips import FACT_COLUMNS, known_zones, stage_green_trips, stage_yellow_trips

SOURCE = ("source_file", "source_row")
PICKUPS = {"Green": "lpep_pickup_datetime", "Yellow": "tpep_pickup_datetime"}


def _located(raw: DataFrame) -> DataFrame:
    """Raw rows with the file and the row number in it that they come from."""
    place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return raw.select("*", *(c.alias(name) for c, name in zip(place, SOURCE, strict=True)))


def _write_staged(raw: dict[str, DataFrame], zones: DataFrame, path: str) -> None:
    """Store the staged trips in two partitions: the trip fact, and the trips that miss a zone."""
    staged = union_tagged({"Green": stage_green_trips(raw["Green"], SOURCE), "Yellow": stage_yellow_trips(raw["Yellow"], SOURCE)})
    roles = {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}
    found = join_dimension_roles(staged, known_zones(zones), "locationid", roles, {"borough": "borough", "zone": "zone"}, how="left")
    placed = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
    fates = found.select(*FACT_COLUMNS, *SOURCE, F.when(placed, "kept").otherwise("unknown_zone").alias("fate"))
    fates.write.partitionBy("fate").parquet(f"{path}/staged")


def _set_aside(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw rows of one service that didn't reach the fact, with their fate."""
    unstaged = F.when(F.col("VendorID").isNull(), "no_vendor").otherwise("repeated")
    met = raw.join(staged.select(*SOURCE, F.col("fate").alias("_fate")), list(SOURCE), "left")
    return met.withColumn("fate", F.coalesce("_fate", unstaged)).drop("_fate").where("fate != 'kept'")


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The trip fact that the last reconciled load stored."""
    return spark.read.parquet(f"{path}/staged").where("fate = 'kept'").select(*FACT_COLUMNS)


def rows_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """Every raw row that isn't in the fact, with all its columns, service and fate."""
    return spark.read.parquet(f"{path}/set_aside")


def _sums(rows: DataFrame, pickup, amount) -> DataFrame:
    month = F.date_trunc("month", pickup).alias("pickup_month")
    return rows.groupBy("service_type", month, "fate").agg(
        F.count("*").alias("row_count"), F.sum(amount).cast(MONEY).alias("total_amount")
    )


def load_reconciled(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Store the trip fact and the rows set aside below ``path``; count both per service, month and fate.

    ``green_raw`` and ``yellow_raw`` must be scans of files. The job fails if the
    counts don't add up to the rows of the raw tables.
    """
    spark = zones.sparkSession
    raw = {"Green": _located(green_raw), "Yellow": _located(yellow_raw)}
    _write_staged(raw, zones, path)
    staged = spark.read.parquet(f"{path}/staged")
    aside = {s: _set_aside(df, staged.where(F.col("service_type") == s)).withColumn("service_type", F.lit(s)) for s, df in raw.items()}
    aside["Green"].unionByName(aside["Yellow"], allowMissingColumns=True).write.parquet(f"{path}/set_aside")

    kept = _sums(staged.where("fate = 'kept'"), F.col("pickup_datetime"), F.col("total_amount"))
    left_out = _sums(rows_set_aside(spark, path), F.coalesce(*PICKUPS.values()), to_money(F.col("total_amount")))
    kept.unionByName(left_out).write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    counted = {r["service_type"]: r["n"] for r in report.groupBy("service_type").agg(F.sum("row_count").alias("n")).collect()}
    for service, df in (("Green", green_raw), ("Yellow", yellow_raw)):
        received = df.count()
        if counted.get(service, 0) != received:
            raise ValueError(f"{service}: {received} raw rows, but {counted.get(service, 0)} accounted for")
    return report

"""Table layouts: even copies, day partitions, vendor clustering and pruning."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.jobs import analyses
from meterline.sources.files import write_partitioned_clustered, write_repartitioned
from meterline.sources.raw import read_table


def test_partitioned_answer_equals_plain_answer(spark, medium):
    pruned = {r["VendorID"] for r in analyses.vendors_in_date_range(spark, medium).collect()}
    plain = {r["VendorID"] for r in analyses.vendors_in_date_range_plain(spark, medium).collect()}
    assert pruned == plain and len(plain) >= 2


def test_day_filter_reads_only_its_partitions(spark, medium, scratch):
    path = os.path.join(scratch, "layout-pruning")
    copy = write_partitioned_clustered(
        read_table(spark, medium, "yellow_tripdata"), path, "tpep_dropoff_datetime", ["VendorID"],
        table="layout_pruning_check",
    )
    query = copy.where(F.col("day").between(F.lit("2020-03-01").cast("date"), F.lit("2020-03-15").cast("date")))
    plan = query.select("VendorID")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "day" in plan
    files = query.inputFiles()
    days = {f.split("day=")[1].split("/")[0] for f in files}
    assert days and all("2020-03-01" <= d <= "2020-03-15" for d in days)


def test_each_day_file_is_sorted_by_vendor(spark, medium, scratch):
    path = os.path.join(scratch, "layout-sorted")
    write_partitioned_clustered(
        read_table(spark, medium, "yellow_tripdata"), path, "tpep_dropoff_datetime", ["VendorID"]
    )
    folders = glob.glob(os.path.join(path, "day=*"))
    assert len(folders) > 100
    for f in glob.glob(os.path.join(path, "day=*", "*.parquet"))[:200]:
        vendors = pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed)


def test_repartitioned_copy_has_n_even_files(spark, medium, scratch):
    path = os.path.join(scratch, "layout-even")
    raw = read_table(spark, medium, "green_tripdata")
    copy = write_repartitioned(raw, path, 4)
    files = glob.glob(os.path.join(path, "*.parquet"))
    counts = [pq.ParquetFile(f).metadata.num_rows for f in files]
    total = raw.count()
    assert len(files) == 4 and sum(counts) == total == copy.count()
    assert max(counts) - min(counts) <= 0.01 * total


def test_even_files_are_written_without_a_shuffle(spark, scratch):
    # More parts than files, each with fewer rows than files.
    rows, path = spark.range(0, 60, 1, 20), os.path.join(scratch, "layout-shares")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("even copy", "even copy")
    copy = write_repartitioned(rows, path, 4)
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("even copy")]
    spark.sparkContext.setJobGroup("other", "other")
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(path, "*.parquet"))]
    assert counts == [15] * 4 and sorted(r.id for r in copy.collect()) == list(range(60))
    assert write_repartitioned(rows.limit(0), path, 4, mode="overwrite").count() == 0

"""Table writers and catalog registration never delete files they were not asked to replace."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from meterline.config import run_folder, shared_folder, table_folder
from meterline.jobs import analyses
from meterline.plans.trip_checks import source_freshness
from meterline.sources.tables import external_table, managed_table, release_name, write_table


def test_writers_refuse_an_existing_folder_by_default(spark, scratch):
    path = os.path.join(scratch, f"table-{uuid.uuid4().hex[:8]}")
    df = spark.range(3)
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)
    write_table(spark.range(5), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_reregistering_a_name_keeps_the_earlier_files(spark, scratch):
    first = os.path.join(scratch, f"copy-{uuid.uuid4().hex[:8]}")
    second = os.path.join(scratch, f"copy-{uuid.uuid4().hex[:8]}")
    managed_table(spark.range(2), "tables_test_copy", first)
    managed_table(spark.range(4), "tables_test_copy", second)
    assert spark.table("tables_test_copy").count() == 4
    assert spark.read.parquet(first).count() == 2
    external_table(spark, "tables_test_external", first)
    external_table(spark, "tables_test_external", first)
    assert spark.table("tables_test_external").count() == 2


def test_a_table_that_owns_its_files_is_never_dropped(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("tables_test_owned")
    with pytest.raises(ValueError):
        release_name(spark, "tables_test_owned")
    assert spark.table("tables_test_owned").count() == 3


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_folder(spark)) and b.startswith(shared_folder(spark))


def test_external_table_over_csv_patterns_and_several_paths(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    for part in ("a-1", "a-2", "b-1"):
        spark.range(2).withColumn("part", F.lit(part)).write.option("header", "true").csv(f"{folder}/{part}")
    options = {"fmt": "csv", "header": "true"}
    assert external_table(spark, "tables_test_csv", f"{folder}/a-1", **options).columns == ["id", "part"]
    assert spark.table("tables_test_csv").count() == 2
    assert external_table(spark, "tables_test_pattern", f"{folder}/a-*", **options).count() == 4
    both = external_table(spark, "tables_test_several", [f"{folder}/a-*", f"{folder}/b-1"], **options)
    assert sorted(r.part for r in both.collect()) == ["a-1", "a-1", "a-2", "a-2", "b-1", "b-1"]


def test_copies_are_replaced_in_place(spark, small):
    for job, name in (
        (analyses.native_trip_table, "yellow_tripdata_native"),
        (analyses.repartitioned_trip_copy, "repartitioned_green_trips"),
    ):
        rows = [job(spark, small).count() for _ in range(2)]
        assert rows[0] == rows[1] == spark.read.parquet(table_folder(spark, name)).count()


def test_freshness_warns_before_it_fails(spark):
    source = {"fhv_tripdata": spark.sql("SELECT timestamp'2021-01-01 00:00:00' AS pickup_datetime")}
    for hour, status in ((1, "pass"), (3, "warn"), (7, "error")):
        found = source_freshness(source, f"2021-01-01 0{hour}:00:00", warn_age_seconds=7200)
        assert found.first().status == status

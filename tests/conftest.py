"""Shared fixtures: one local Spark session and DuckDB views of the raw tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from meterline.config import configure

RAW_TABLES = (
    "taxi_zones",
    "green_tripdata",
    "yellow_tripdata",
    "fhv_tripdata",
    "trip_messages",
    "ride_pages",
    "shop_customers",
    "shop_orders",
    "shop_payments",
)


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("meterline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_medium(medium: str) -> duckdb.DuckDBPyConnection:
    return duck_over(medium)


@pytest.fixture(scope="session")
def duck_odd(odd: str) -> duckdb.DuckDBPyConnection:
    return duck_over(odd)

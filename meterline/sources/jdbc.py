"""Reading a relational table for analysis, in parallel slices of a numeric column.

The session job's result table can live in a relational database; this reads
it (or any table) with one JDBC query per slice of ``column`` between
``lower`` and ``upper``, so executors share the read instead of one
connection pulling every row. The JDBC driver for the database must be on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``slices`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )

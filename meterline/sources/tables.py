"""Writing and registering tables: materialised copies, views and catalog tables.

Tables are Parquet folders. Writers refuse a folder that already exists
unless the caller passes ``mode="overwrite"`` for a folder it owns, so no
writer removes files it was not asked to replace. ``materialize`` writes and
hands back a fresh scan, which also cuts the lineage of everything upstream,
so later stages re-read files instead of recomputing the plan after a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of the result."""
    write_table(df, path, mode, partition_by)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Bind ``df`` to a session view name so SQL can read it."""
    df.createOrReplaceTempView(name)
    return df


def release_name(spark: SparkSession, name: str) -> None:
    """Unregister an earlier table called ``name`` so the name can be reused.

    Only a table kept at its own location is unregistered, and its files stay
    where they are; a table whose files the catalog owns is left alone and
    the call fails, since dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"table {name} owns its files; drop or rename it deliberately")
    spark.sql(f"DROP TABLE {name}")


def external_table(
    spark: SparkSession, name: str, path: str | list[str], fmt: str = "parquet", **options: str
) -> DataFrame:
    """Register (or re-register) ``name`` over files in place, without copying them.

    One folder or file becomes a catalog table that later sessions see. Several
    paths, or patterns such as ``trips-2019-*.csv``, become a view of this session,
    since a catalog table has one location. ``options`` go to the reader, for
    example ``header="true"`` for CSV files.
    """
    paths = [path] if isinstance(path, str) else path
    if len(paths) == 1 and not set("*?[{") & set(paths[0]):
        release_name(spark, name)
        spark.catalog.createTable(name, path=paths[0], source=fmt, **options)
    else:
        materialize_view(spark.read.format(fmt).options(**options).load(paths), name)
    return spark.table(name)


def managed_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Create table ``name`` as a copy of ``df`` stored at ``path``, replacing an earlier ``name``.

    The earlier table is unregistered, not deleted; the copy goes to its own
    location, which must be new unless ``mode="overwrite"`` says the caller
    owns it.
    """
    release_name(df.sparkSession, name)
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)

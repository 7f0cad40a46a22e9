"""Session settings and the shared folder that jobs write their tables to.

Every timestamp in the warehouse is a UTC instant, so the session time zone is
pinned to UTC before any plan is built. Tables that jobs materialise go under
the folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system every executor can reach, and it is also where ``checkpoint()``
writes, so lineage cuts and materialised tables live side by side.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the plans rely on: UTC time, adaptive execution with
# skew-join splitting and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the warehouse plans assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the folder set through ``SparkContext.setCheckpointDir``.
    A session running in local mode with neither set gets a new temporary
    folder as its checkpoint folder. On a cluster the setting is required,
    since a machine-local folder would lose data once an executor goes away.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-run-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write tables"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run.

    Jobs write their tables below it, so replacing a table only ever touches
    files the same run made.
    """
    return f"{shared_folder(spark)}/meterline/{label}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, label: str) -> str:
    """The folder that belongs to the job called ``label``, the same for every run.

    A job that replaces its output in place keeps it here.
    """
    return f"{shared_folder(spark)}/meterline/tables/{label}"

"""A topic of key/value records, kept as Parquet files in a folder.

This is the offline transport for the trip topic: the same ``topic``,
``msg_partition``, ``msg_offset``, ``publish_ts``, ``key`` and ``value``
columns a broker hands over, read as a table or as a stream of new files.
A broker connector can replace it by producing those columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.raw import TOPIC_RECORD_SCHEMA

# Lower bits of monotonically_increasing_id that number rows within a task.
_ROW_BITS = (1 << 33) - 1


def publish(records: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Append records to the topic folder, spread over ``partitions`` partitions.

    By default there are as many partitions as tasks that the cluster runs at
    once. Rows are dealt out round-robin; each partition numbers its records in
    order, from the first offset that no earlier record of the topic has. The
    write commits as one job, so every message of the call is in the topic once
    it returns. Returns a scan of the topic.
    """
    spread = records.repartition(partitions or records.sparkSession.sparkContext.defaultParallelism)
    first = _next_offset(records.sparkSession, folder)
    stamped = spread.select(
        "topic",
        F.spark_partition_id().alias("msg_partition"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)) + F.lit(first)).alias("msg_offset"),
        F.current_timestamp().alias("publish_ts"),
        "key",
        "value",
    )
    stamped.write.mode("append").parquet(folder)
    return read_topic(records.sparkSession, folder)


def _next_offset(spark: SparkSession, folder: str) -> int:
    """The offset after the highest one in the topic, 0 for a topic without records."""
    try:
        highest = read_topic(spark, folder).agg(F.max("msg_offset")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        highest = None
    return 0 if highest is None else highest + 1


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a topic folder, from the earliest offset."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(folder)


def stream_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of a topic folder as a stream: each new file is new records."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _broker_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        "key",
        "value",
    )


def stream_broker_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A broker topic as a stream from the earliest offset, with the topic folder's columns.

    Needs Spark's Kafka connector on the classpath; the session jobs accept
    the result in place of ``stream_topic``.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return _broker_columns(records)


def publish_to_broker(records: DataFrame, servers: str, topic: str) -> None:
    """Write topic records (``key``, ``value``) to a broker topic; the job fails if any send fails."""
    records.select("key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()

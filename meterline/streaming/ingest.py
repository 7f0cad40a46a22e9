"""Continuous topic ingest: decoded records into a table, the rest into a quarantine table.

Each micro-batch is split into decodable and undecodable records; both are
upserted keyed by (msg_partition, msg_offset) under the batch id, so a batch
replayed after a failure rewrites its own rows and a record is never written
twice. Redelivered copies of a value keep their own offsets and stay. The
checkpoint keeps the consumed offsets, so a stopped job resumes after the
last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.keyed_table import read_keyed, stream_writer, upsert
from meterline.sources.topic import stream_topic
from meterline.streaming.codec import (
    DECODED_COLUMNS,
    decode_trip_messages,
    decoded_rows,
    quarantined_rows,
)

RECORD_KEY = ("msg_partition", "msg_offset")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.TimestampType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)


@dataclass
class TopicIngest:
    """Where the ingest job reads, writes and keeps its checkpoint."""

    topic_folder: str
    table_path: str
    quarantine_path: str
    checkpoint: str
    max_files_per_trigger: int | None = None


def start(spark: SparkSession, job: TopicIngest, available_now: bool = True,
          processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the topic is drained."""
    decoded = decode_trip_messages(stream_topic(spark, job.topic_folder, job.max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # A topic holds one record per partition and offset, so each batch is unique per key.
            writer = stream_writer(batch)
            upsert(decoded_rows(batch), job.table_path, list(RECORD_KEY), batch_id, unique=True, writer=writer)
            upsert(quarantined_rows(batch), job.quarantine_path, list(RECORD_KEY), batch_id, unique=True, writer=writer)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", job.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_drained(spark: SparkSession, job: TopicIngest) -> None:
    """Run the ingest over everything in the topic now."""
    query = start(spark, job, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingested(spark: SparkSession, job: TopicIngest) -> DataFrame:
    """The target table: one row per decodable record."""
    return read_keyed(spark, job.table_path, list(RECORD_KEY), schema=DECODED_SCHEMA).select(*DECODED_COLUMNS)


def quarantined(spark: SparkSession, job: TopicIngest) -> DataFrame:
    """The quarantine table: partition, offset and raw value of each undecodable record."""
    return read_keyed(spark, job.quarantine_path, list(RECORD_KEY), schema=QUARANTINE_SCHEMA)

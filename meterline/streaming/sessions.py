"""The session stream: trip topic in, closed five-minute sessions upserted into a keyed table.

Records are decoded as they arrive; undecodable ones are left out. Dropoff
time is the event time, with a five-second watermark: a record whose own
session window (dropoff plus the gap) is already behind the watermark is
dropped as late. Sessions are emitted once the watermark passes their end
(append mode) and upserted by (pair, first pickup, last dropoff), each
micro-batch under its batch id, so a batch replayed after a failure rewrites
the same rows instead of adding them. The checkpoint keeps offsets and open
sessions, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.keyed_table import read_keyed, stream_writer, upsert
from meterline.operators.sessions import SESSION_GAP, streaming_session_aggregate
from meterline.plans.topic import PAIR
from meterline.sources.topic import stream_broker_topic, stream_topic
from meterline.streaming.codec import decode_trip_messages, decoded_rows

# Event-time delay after which a record counts as late.
WATERMARK_DELAY = "5 seconds"

# Trips of a busy pair are merged into sessions before the shuffle, so its one
# state task gets few rows; open sessions are kept on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Key of the session table.
SESSION_KEY = (*PAIR, "lpep_pickup_datetime", "lpep_dropoff_datetime")

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampType()),
        T.StructField("num_hits", T.LongType()),
    ]
)


@dataclass
class SessionStream:
    """Where the session job reads, writes and keeps its checkpoint."""

    topic_folder: str
    table_path: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    gap: str = SESSION_GAP
    delay: str = WATERMARK_DELAY
    broker: tuple[str, str] | None = None
    """(servers, topic) to read a broker topic instead of the topic folder."""
    state_partitions: int | None = None
    """Partitions of the session state; fixed by the first checkpoint, the session's
    shuffle partition count when not given."""


def closed_sessions(decoded: DataFrame, gap: str = SESSION_GAP, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Sessions of a decoded trip stream, watermarked on dropoff time."""
    watermarked = decoded.withWatermark("lpep_dropoff_datetime", delay)
    return streaming_session_aggregate(watermarked, PAIR, "lpep_dropoff_datetime", "lpep_pickup_datetime", gap)


def start(spark: SparkSession, job: SessionStream, available_now: bool = True,
          processing_time: str = "30 seconds", close_sessions: bool = True) -> StreamingQuery:
    """Start the session job; with ``available_now`` it stops once the topic is drained.

    After the last records, a batch without new ones writes the sessions that
    their watermark closes. A run that stops midway and is resumed over later
    records leaves that batch out (``close_sessions=False``), and then writes
    the same table as an uninterrupted run. The
    query takes its settings when it starts, so the session's own settings
    are restored right after.
    """
    settings = {**STATE_SETTINGS, "spark.sql.streaming.noDataMicroBatches.enabled": str(close_sessions).lower()}
    if job.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(job.state_partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    if job.broker:
        records = stream_broker_topic(spark, *job.broker)
    else:
        records = stream_topic(spark, job.topic_folder, job.max_files_per_trigger)
    sessions = closed_sessions(decoded_rows(decode_trip_messages(records)), job.gap, job.delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Sessions of one pair never share a last dropoff, so emitted rows are unique per key.
        upsert(batch, job.table_path, list(SESSION_KEY), batch_id, unique=True, writer=stream_writer(batch))

    writer = (
        sessions.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", job.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_until_drained(spark: SparkSession, job: SessionStream, close_sessions: bool = True) -> list[dict]:
    """Run the job over everything in the topic now; return its progress reports."""
    query = start(spark, job, available_now=True, close_sessions=close_sessions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress]


def session_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed session table as it stands."""
    return read_keyed(spark, table_path, list(SESSION_KEY), schema=SESSION_SCHEMA).select(*SESSION_KEY, "num_hits")


def late_records(decoded_batch: DataFrame, watermark: str, gap: str = SESSION_GAP) -> DataFrame:
    """Records of one micro-batch that the session operator drops as late.

    A record is late when its own session window, dropoff plus ``gap``, ends
    at or before the watermark used for late records in that batch, which is
    the watermark of the batch before it (see ``late_watermarks``).
    """
    end = F.col("lpep_dropoff_datetime") + F.expr(f"INTERVAL {gap}")
    return decoded_batch.where(end <= F.to_timestamp(F.lit(watermark)))


def late_watermarks(progress: list) -> dict[int, str]:
    """Batch id -> watermark that decides late records in that batch.

    Spark evicts state with the current batch's watermark but filters late
    input with the previous batch's, so a record is compared with the
    watermark reported one batch earlier.
    """
    reported = {}
    for p in progress:
        info = json.loads(p.json) if hasattr(p, "json") else p
        reported[info["batchId"]] = info.get("eventTime", {}).get("watermark")
    return {b: reported.get(b - 1) for b in reported if reported.get(b - 1)}


def dropped_by_watermark(progress: list) -> int:
    """Records the session operator dropped as late, summed over progress reports."""
    total = 0
    for p in progress:
        info = json.loads(p.json) if hasattr(p, "json") else p
        total += sum(op.get("numRowsDroppedByWatermark", 0) for op in info.get("stateOperators", []))
    return total

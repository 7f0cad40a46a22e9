"""The session stream and the topic ingest on small topics built by the tests.

The trip messages here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from meterline.sources.raw import TOPIC_RECORD_SCHEMA
from meterline.streaming import codec, ingest, sessions

BASE = 1_570_000_000  # an instant in October 2019, in epoch seconds


def message(pu, do, dropoff_s, pickup_s=None):
    fmt = "%Y-%m-%d %H:%M:%S"
    import time

    def text(s):
        return time.strftime(fmt, time.gmtime(BASE + s))

    return json.dumps({
        "lpep_pickup_datetime": text(dropoff_s - 60 if pickup_s is None else pickup_s),
        "lpep_dropoff_datetime": text(dropoff_s),
        "PULocationID": pu, "DOLocationID": do,
        "passenger_count": 1, "trip_distance": 1.0, "tip_amount": 0.0,
    }).encode()


def append_batch(spark, folder, records, first_offset):
    rows = [("green_tripdata", 0, first_offset + i, None, None, v) for i, v in enumerate(records)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).repartition(1).write.mode("append").parquet(folder)
    return first_offset + len(records)


def new_job(scratch):
    run = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    return sessions.SessionStream(
        topic_folder=f"{run}/topic", table_path=f"{run}/table", checkpoint=f"{run}/checkpoint",
        max_files_per_trigger=1,
    )


def test_late_record_is_dropped_by_the_previous_batch_watermark(spark, scratch):
    job = new_job(scratch)
    offset = append_batch(spark, job.topic_folder, [message(1, 1, 1000)], 0)
    offset = append_batch(spark, job.topic_folder, [message(2, 2, 2000)], offset)
    # Third batch: the late-record watermark is now 995 s (first batch's max minus 5 s).
    # Key 3 at 10 s ends its window at 310 s, behind it; key 4 at 900 s ends at 1200 s.
    # Key 5 at 5000 s moves the watermark on so the earlier sessions close.
    offset = append_batch(spark, job.topic_folder, [message(3, 3, 10), message(4, 4, 900), message(5, 5, 5000)], offset)
    append_batch(spark, job.topic_folder, [message(6, 6, 9000)], offset)
    progress = sessions.run_until_drained(spark, job)
    table = {(r["PULocationID"], r["num_hits"]) for r in sessions.session_table(spark, job.table_path).collect()}
    assert (3, 1) not in table
    assert {(1, 1), (2, 1), (4, 1)} <= table
    assert sessions.late_watermarks(progress)[2].startswith("2019-10-02T07:23")
    assert sessions.dropped_by_watermark(progress) == 1
    third = codec.decoded_rows(codec.decode_trip_messages(
        spark.read.parquet(job.topic_folder).where(F.col("msg_offset").between(2, 4))))
    late = sessions.late_records(third, sessions.late_watermarks(progress)[2]).collect()
    assert [r["PULocationID"] for r in late] == [3]


def test_session_boundary_joins_at_exactly_the_gap(spark, scratch):
    job = new_job(scratch)
    offset = append_batch(spark, job.topic_folder, [message(7, 7, 0), message(7, 7, 300), message(7, 7, 601)], 0)
    offset = append_batch(spark, job.topic_folder, [message(8, 8, 10_000)], offset)
    append_batch(spark, job.topic_folder, [message(9, 9, 20_000)], offset)
    sessions.run_until_drained(spark, job)
    hits = sorted(r["num_hits"] for r in sessions.session_table(spark, job.table_path)
                  .where(F.col("PULocationID") == 7).collect())
    assert hits == [1, 2]


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    run = os.path.join(scratch, f"ingest-{uuid.uuid4().hex[:8]}")
    job = ingest.TopicIngest(f"{run}/topic", f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint", 1)
    # Made-up records: two good ones, a cut-off object, a NULL value, and a NaN in an unread field.
    offset = append_batch(spark, job.topic_folder, [message(1, 2, 100), b'{"lpep_pickup_datetime": "2019-'], 0)
    ingest.run_until_drained(spark, job)
    nan = b'{"lpep_pickup_datetime": "2019-10-02 00:00:00", "PULocationID": 3, "passenger_count": NaN}'
    append_batch(spark, job.topic_folder, [message(2, 3, 200), None, nan], offset)
    ingest.run_until_drained(spark, job)
    ingest.run_until_drained(spark, job)
    kept = sorted(r["msg_offset"] for r in ingest.ingested(spark, job).collect())
    bad = sorted(r["msg_offset"] for r in ingest.quarantined(spark, job).collect())
    assert kept == [0, 2, 4] and bad == [1, 3]

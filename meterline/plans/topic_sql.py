"""Reference SQL for the topic and ride API queries, in DuckDB's dialect, over the raw tables.

DuckDB's JSON reader rejects bare NaN, which the trip messages carry in
fields nobody reads, so the decoding reference turns a bare NaN value into
null before validating.
"""

from __future__ import annotations

DECODE_TRIP_MESSAGES_SQL = r"""WITH texts AS (
    SELECT msg_partition, msg_offset,
           regexp_replace(try(decode(value)), ':\s*NaN\s*([,}])', ': null\1', 'g') AS v
    FROM trip_messages WHERE value IS NOT NULL),
objects AS (
    SELECT msg_partition, msg_offset, v FROM texts
    WHERE v IS NOT NULL AND try(json_valid(v)) AND json_type(v) = 'OBJECT'),
typed AS (
    SELECT msg_partition, msg_offset,
           v->>'lpep_pickup_datetime' AS pickup_text, v->>'lpep_dropoff_datetime' AS dropoff_text,
           v->>'PULocationID' AS pu_text, v->>'DOLocationID' AS do_text,
           try_strptime(v->>'lpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
           try_strptime(v->>'lpep_dropoff_datetime', '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
           TRY_CAST(v->>'PULocationID' AS INTEGER) AS PULocationID,
           TRY_CAST(v->>'DOLocationID' AS INTEGER) AS DOLocationID
    FROM objects)
SELECT msg_partition, msg_offset, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
FROM typed
WHERE (pickup_text IS NULL OR lpep_pickup_datetime IS NOT NULL)
  AND (dropoff_text IS NULL OR lpep_dropoff_datetime IS NOT NULL)
  AND (pu_text IS NULL OR PULocationID IS NOT NULL)
  AND (do_text IS NULL OR DOLocationID IS NOT NULL)"""

TOPIC_RECORD_DISPLAY_SQL = """WITH texts AS (
    SELECT msg_partition, msg_offset, topic, decode(key) AS key_text, decode(value) AS value_text
    FROM trip_messages)
SELECT msg_partition, msg_offset, topic, key_text, value_text,
       'Consumed event from topic ' || topic || ': key = '
       || rpad(COALESCE(key_text, ''), CAST(greatest(12, length(COALESCE(key_text, ''))) AS INTEGER), ' ')
       || ' value = '
       || rpad(COALESCE(value_text, ''), CAST(greatest(12, length(COALESCE(value_text, ''))) AS INTEGER), ' ') AS line
FROM texts"""

_SESSIONS = f"""decoded AS ({DECODE_TRIP_MESSAGES_SQL}),
gaps AS (
    SELECT *, CASE WHEN epoch(lpep_dropoff_datetime)
                        - epoch(lag(lpep_dropoff_datetime) OVER w) <= 300 THEN 0 ELSE 1 END AS starts
    FROM decoded WHERE lpep_dropoff_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY lpep_dropoff_datetime)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY lpep_dropoff_datetime
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps),
sessions AS (
    SELECT PULocationID, DOLocationID, min(lpep_pickup_datetime) AS lpep_pickup_datetime,
           max(lpep_dropoff_datetime) AS lpep_dropoff_datetime, count(*) AS num_hits
    FROM numbered GROUP BY PULocationID, DOLocationID, session_no)"""

TRIP_SESSIONS_BATCH_SQL = f"WITH {_SESSIONS}\nSELECT * FROM sessions"

TOP_SESSIONS_SQL = f"""WITH {_SESSIONS}
SELECT * FROM sessions
ORDER BY num_hits DESC, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
         lpep_pickup_datetime NULLS FIRST, lpep_dropoff_datetime NULLS FIRST
LIMIT 10"""

SESSION_DRILLDOWN_SQL = f"""WITH decoded AS ({DECODE_TRIP_MESSAGES_SQL})
SELECT msg_partition, msg_offset, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
FROM decoded
WHERE PULocationID = 75 AND DOLocationID = 74
  AND lpep_pickup_datetime >= TIMESTAMP '2019-10-05 00:00:00'
  AND lpep_dropoff_datetime <= TIMESTAMP '2019-10-12 00:00:00'
ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime, msg_partition, msg_offset"""

APPROX_BUSIEST_PAIRS_SQL = f"""WITH decoded AS ({DECODE_TRIP_MESSAGES_SQL})
SELECT PULocationID, DOLocationID, count(*) AS trips
FROM decoded
GROUP BY PULocationID, DOLocationID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM decoded)"""

_RIDES = """first_empty AS (SELECT min(page_no) AS page_no FROM ride_pages WHERE body = '[]'),
kept AS (SELECT body FROM ride_pages
         WHERE (SELECT page_no FROM first_empty) IS NULL OR page_no < (SELECT page_no FROM first_empty)),
objects AS (SELECT unnest(from_json(body, '["json"]')) AS j FROM kept),
rides AS (
    SELECT j->>'vendor_name' AS vendor_name,
           COALESCE(try_strptime(j->>'Trip_Pickup_DateTime', '%Y-%m-%d %H:%M:%S'),
                    try_strptime(j->>'Trip_Pickup_DateTime', '%Y-%m-%dT%H:%M:%SZ')) AS trip_pickup_date_time,
           COALESCE(try_strptime(j->>'Trip_Dropoff_DateTime', '%Y-%m-%d %H:%M:%S'),
                    try_strptime(j->>'Trip_Dropoff_DateTime', '%Y-%m-%dT%H:%M:%SZ')) AS trip_dropoff_date_time,
           CAST(j->>'Passenger_Count' AS BIGINT) AS passenger_count,
           CAST(j->>'Trip_Distance' AS DOUBLE) AS trip_distance,
           CAST(j->>'Start_Lon' AS DOUBLE) AS start_lon, CAST(j->>'Start_Lat' AS DOUBLE) AS start_lat,
           CAST(j->>'End_Lon' AS DOUBLE) AS end_lon, CAST(j->>'End_Lat' AS DOUBLE) AS end_lat,
           j->>'Payment_Type' AS payment_type,
           CAST(j->>'Fare_Amt' AS DOUBLE) AS fare_amt, CAST(j->>'surcharge' AS DOUBLE) AS surcharge,
           CAST(j->>'mta_tax' AS DOUBLE) AS mta_tax, CAST(j->>'Tip_Amt' AS DOUBLE) AS tip_amt,
           CAST(j->>'Tolls_Amt' AS DOUBLE) AS tolls_amt, CAST(j->>'Total_Amt' AS DOUBLE) AS total_amt
    FROM objects)"""

RIDE_API_INGEST_SQL = f"WITH {_RIDES}\nSELECT * FROM rides"

AVERAGE_RIDE_MINUTES_SQL = f"""WITH {_RIDES}
SELECT avg(date_diff('minute', date_trunc('minute', trip_pickup_date_time),
                     date_trunc('minute', trip_dropoff_date_time))) AS avg_minutes
FROM rides"""

QUARANTINED_TRIP_MESSAGES_SQL = f"""WITH decoded AS ({DECODE_TRIP_MESSAGES_SQL})
SELECT m.msg_partition, m.msg_offset, m.value
FROM trip_messages m
ANTI JOIN decoded d ON m.msg_partition = d.msg_partition AND m.msg_offset = d.msg_offset"""

SESSION_GAPS_PER_PAIR_SQL = f"""WITH decoded AS ({DECODE_TRIP_MESSAGES_SQL}),
gaps AS (
    SELECT PULocationID, DOLocationID,
           epoch(lpep_dropoff_datetime) - epoch(lag(lpep_dropoff_datetime) OVER (
               PARTITION BY PULocationID, DOLocationID ORDER BY lpep_dropoff_datetime)) AS gap
    FROM decoded WHERE lpep_dropoff_datetime IS NOT NULL)
SELECT PULocationID, DOLocationID, count(gap) AS gaps, min(gap) AS min_gap,
       quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.9) AS p90,
       quantile_cont(gap, 0.95) AS p95, quantile_cont(gap, 0.97) AS p97,
       max(gap) AS max_gap, count(*) FILTER (gap > 300) AS gaps_over_300
FROM gaps GROUP BY PULocationID, DOLocationID"""

TOPIC_DELIVERY_REPORT_SQL = f"""WITH good AS ({DECODE_TRIP_MESSAGES_SQL}),
records AS (
    SELECT m.msg_partition, m.msg_offset, CAST(m.publish_ts AT TIME ZONE 'UTC' AS DATE) AS publish_day, m.value,
           g.msg_offset IS NOT NULL AS decoded, epoch(g.lpep_dropoff_datetime) AS dropoff
    FROM trip_messages m
    LEFT JOIN good g ON m.msg_partition = g.msg_partition AND m.msg_offset = g.msg_offset),
compared AS (
    SELECT *, decoded AND row_number() OVER (
                  PARTITION BY msg_partition, decoded, value ORDER BY msg_offset) > 1 AS redelivered,
           COALESCE(greatest(0, max(dropoff) OVER (
               PARTITION BY msg_partition ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - dropoff), 0) AS lag
    FROM records)
SELECT msg_partition, publish_day, count(*) AS records, count(*) FILTER (NOT decoded) AS undecodable,
       count(*) FILTER (redelivered) AS redelivered, count(*) FILTER (lag > 5) AS lag_over_5, max(lag) AS max_lag
FROM compared GROUP BY msg_partition, publish_day"""

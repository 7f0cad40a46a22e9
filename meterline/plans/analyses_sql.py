"""Reference SQL for the ad-hoc trip questions, in DuckDB's dialect, over the raw tables."""

from __future__ import annotations

TRIPS_ON_DAY_SQL = """SELECT count(*) AS trips FROM yellow_tripdata
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) = DATE '2019-10-15'"""

LONGEST_TRIP_HOURS_SQL = """SELECT max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0)
       AS max_hours
FROM yellow_tripdata"""

PICKUP_ZONE_FREQUENCY_SQL = """SELECT z.Zone AS zone, count(*) AS trips
FROM yellow_tripdata y LEFT JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY z.Zone
ORDER BY trips ASC, zone ASC NULLS FIRST"""

ZERO_FARE_COUNT_SQL = """SELECT count(*) AS zero_fares FROM yellow_tripdata WHERE fare_amount = 0"""

DISTINCT_PICKUP_LOCATIONS_SQL = """SELECT count(DISTINCT PULocationID) AS pickup_locations FROM yellow_tripdata"""

SAME_ZONE_TRIP_COUNTS_SQL = """SELECT PULocationID, count(*) AS trips FROM green_tripdata
WHERE PULocationID = DOLocationID GROUP BY PULocationID
ORDER BY trips DESC, PULocationID ASC"""

VENDORS_IN_DATE_RANGE_SQL = """SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'"""

TAXI_BATCH_QUESTIONS_SQL = f"""WITH zone_counts AS ({PICKUP_ZONE_FREQUENCY_SQL}),
rarest AS (SELECT zone, trips FROM zone_counts ORDER BY trips ASC, zone ASC NULLS FIRST LIMIT 1)
SELECT ({TRIPS_ON_DAY_SQL}) AS trips_on_day, ({LONGEST_TRIP_HOURS_SQL}) AS max_hours,
       (SELECT zone FROM rarest) AS rarest_zone, (SELECT trips FROM rarest) AS rarest_zone_trips"""

PARTITIONED_CLUSTERED_TRIPS_SQL = """SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, total_amount, CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) AS day
FROM yellow_tripdata"""

REPARTITIONED_TRIP_COPY_SQL = """SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
       timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, total_amount
FROM green_tripdata"""

EXTERNAL_TRIP_TABLE_SQL = """SELECT count(*) AS row_count FROM yellow_tripdata"""

NATIVE_TRIP_TABLE_SQL = """SELECT * REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
                  timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
FROM yellow_tripdata"""

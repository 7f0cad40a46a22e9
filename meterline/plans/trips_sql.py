"""Reference SQL for the trip models, in DuckDB's dialect.

Each constant states, over the raw tables registered as views under their own
names, what the matching model returns. The tests run them in DuckDB and
compare the rows with the Spark plans. Times are read as UTC wall-clock
timestamps.
"""

from __future__ import annotations

_PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
        WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"""

_MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")


def _staged(raw: str, prefix: str, green: bool) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    if green:
        rest = ("store_and_fwd_flag, RatecodeID, passenger_count, trip_distance, fare_amount, extra, "
                "mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, payment_type, "
                "trip_type, congestion_surcharge")
        trip_type, ehail = "CAST(trip_type AS BIGINT)", "CAST(ehail_fee AS DECIMAL(38,9))"
    else:
        rest = ("passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, payment_type, "
                "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
                "congestion_surcharge")
        trip_type, ehail = "CAST(1 AS BIGINT)", "CAST(0 AS DECIMAL(38,9))"
    order = ", ".join(f"{c.strip()} ASC NULLS LAST"
                      for c in [dropoff, "PULocationID", "DOLocationID", "total_amount", *rest.split(",")])
    money = ",\n           ".join(f"CAST({c} AS DECIMAL(38,9)) AS {c}" for c in _MONEY)
    return f"""SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S') || '+00') AS tripid,
           CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
           CAST(PULocationID AS BIGINT) AS pickup_locationid, CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
           {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
           CAST(passenger_count AS BIGINT) AS passenger_count,
           CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, {trip_type} AS trip_type,
           {money},
           {ehail} AS ehail_fee,
           CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
           CAST(COALESCE(payment_type, 0) AS BIGINT) AS payment_type,
           {_PAYMENT_LABEL} AS payment_type_description
    FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
          FROM (SELECT * REPLACE (timezone('UTC', {pickup}) AS {pickup}, timezone('UTC', {dropoff}) AS {dropoff})
                FROM {raw}) r
          WHERE VendorID IS NOT NULL) d
    WHERE rn = 1"""


STAGED_GREEN_TRIPS_SQL = _staged("green_tripdata", "lpep", green=True)
STAGED_YELLOW_TRIPS_SQL = _staged("yellow_tripdata", "tpep", green=False)

_FACT_BODY = """SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
           t.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
           t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
           t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
           t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
           t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
           t.payment_type, t.payment_type_description
    FROM (SELECT *, 'Green' AS service_type FROM staged_green
          UNION ALL SELECT *, 'Yellow' AS service_type FROM staged_yellow) t
    JOIN taxi_zones pz ON t.pickup_locationid = pz.LocationID
    JOIN taxi_zones dz ON t.dropoff_locationid = dz.LocationID
    WHERE pz.Borough IS NOT NULL AND pz.Borough <> 'Unknown'
      AND dz.Borough IS NOT NULL AND dz.Borough <> 'Unknown'"""

_FACT_CTES = f"""staged_green AS ({STAGED_GREEN_TRIPS_SQL}),
staged_yellow AS ({STAGED_YELLOW_TRIPS_SQL}),
trip_fact AS ({_FACT_BODY})"""

TRIP_FACT_SQL = f"WITH {_FACT_CTES}\nSELECT * FROM trip_fact"

ZONE_DIMENSION_SQL = """SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

STAGED_FHV_TRIPS_SQL = """SELECT dispatching_base_num, timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropOff_datetime) AS dropoff_datetime, PUlocationID AS pulocationid,
       DOlocationID AS dolocationid, SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"""

_FHV_FACT_CTES = f"""staged_fhv AS ({STAGED_FHV_TRIPS_SQL}),
fhv_fact AS (
    SELECT f.dispatching_base_num, CAST(year(f.pickup_datetime) AS BIGINT) AS year,
           CAST(month(f.pickup_datetime) AS BIGINT) AS month, f.pickup_datetime, f.dropoff_datetime,
           f.pulocationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
           f.dolocationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
           f.sr_flag, f.affiliated_base_number
    FROM staged_fhv f
    JOIN taxi_zones pz ON f.pulocationid = pz.LocationID
    JOIN taxi_zones dz ON f.dolocationid = dz.LocationID
    WHERE pz.Borough IS NOT NULL AND pz.Borough <> 'Unknown'
      AND dz.Borough IS NOT NULL AND dz.Borough <> 'Unknown')"""

FHV_TRIP_FACT_SQL = f"WITH {_FHV_FACT_CTES}\nSELECT * FROM fhv_fact"

VALID_TRIPS_SQL = f"""WITH {_FACT_CTES}
SELECT tripid, service_type, pickup_locationid, dropoff_locationid, pickup_datetime,
       fare_amount, trip_distance, total_amount, payment_type_description
FROM trip_fact
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Credit Card', 'Cash')"""

RECENT_TRIPS_SQL = f"""WITH {_FACT_CTES}
SELECT tripid, service_type, pickup_datetime, pickup_zone, total_amount
FROM trip_fact
WHERE CAST(pickup_datetime AS DATE) >= DATE '2020-12-20' - INTERVAL 30 DAY"""

MONTHLY_ZONE_REVENUE_SQL = f"""WITH {_FACT_CTES}
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM trip_fact
GROUP BY 1, 2, 3"""

_QUARTER_REVENUE = """quarter_revenue AS (
    SELECT service_type, year(pickup_datetime) AS yr, quarter(pickup_datetime) AS q,
           CAST(year(pickup_datetime) AS VARCHAR) || '-' || CAST(quarter(pickup_datetime) AS VARCHAR) AS year_quarter,
           sum(total_amount) AS revenue
    FROM trip_fact GROUP BY 1, 2, 3, 4)"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""WITH {_FACT_CTES},
{_QUARTER_REVENUE},
growth AS (
    SELECT service_type, yr, year_quarter, revenue,
           lag(revenue, 4) OVER (PARTITION BY service_type ORDER BY year_quarter) AS last_revenue
    FROM quarter_revenue),
scored AS (
    SELECT service_type, year_quarter,
           CAST(round(100 * (revenue - last_revenue) / CAST(NULLIF(last_revenue, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS yoy
    FROM growth WHERE yr = 2020)
SELECT service_type, year_quarter, yoy,
       CAST(row_number() OVER (PARTITION BY service_type ORDER BY yoy DESC NULLS LAST, year_quarter) AS INTEGER) AS rn
FROM scored"""

QUARTERLY_REVENUE_GROWTH_CALENDAR_SQL = f"""WITH {_FACT_CTES},
{_QUARTER_REVENUE},
scored AS (
    SELECT c.service_type, c.year_quarter, c.revenue AS current_revenue, p.revenue AS last_year_revenue,
           CAST(round(100 * (c.revenue - p.revenue) / CAST(NULLIF(p.revenue, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS yoy
    FROM quarter_revenue c
    LEFT JOIN quarter_revenue p ON p.service_type = c.service_type AND p.q = c.q AND p.yr = c.yr - 1
    WHERE c.yr = 2020)
SELECT service_type, year_quarter, current_revenue, last_year_revenue, yoy,
       CAST(row_number() OVER (PARTITION BY service_type ORDER BY yoy DESC NULLS LAST, year_quarter) AS INTEGER) AS rn
FROM scored"""

MONTHLY_FARE_PERCENTILES_SQL = f"""WITH staged_green AS ({STAGED_GREEN_TRIPS_SQL}),
staged_yellow AS ({STAGED_YELLOW_TRIPS_SQL}),
trips AS (SELECT 'Green' AS service_type, * FROM staged_green
          UNION ALL SELECT 'Yellow' AS service_type, * FROM staged_yellow)
SELECT service_type, CAST(max(fare_amount) AS DOUBLE) AS max_fare,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM trips
WHERE strftime(pickup_datetime, '%Y-%m') = '2020-04'
  AND ((fare_amount > 0 AND trip_distance > 0 AND payment_type = 1) OR payment_type = 2)
GROUP BY service_type"""

FHV_TRAVEL_TIME_RANKING_SQL = f"""WITH {_FHV_FACT_CTES},
p90 AS (
    SELECT pulocationid, dolocationid, pickup_zone, dropoff_zone,
           quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9) AS p90
    FROM fhv_fact
    WHERE strftime(pickup_datetime, '%Y-%m') = '2019-11' AND dropoff_datetime IS NOT NULL
    GROUP BY 1, 2, 3, 4),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC, dropoff_zone ASC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT pickup_zone, dropoff_zone, p90 FROM p90
          WHERE pickup_zone IN ('Kestrel Junction', 'Airfield Terminal', 'Tern/Gull/Heron Islands')) d)
SELECT pickup_zone, dropoff_zone, p90 FROM ranked WHERE rn = 2"""

NEGATIVE_FARE_ROWS_SQL = f"""WITH {_FACT_CTES}
SELECT service_type, tripid, fare_amount FROM trip_fact WHERE fare_amount < 0"""

NONPOSITIVE_DISTANCE_ROWS_SQL = f"""WITH {_FACT_CTES}
SELECT service_type, tripid, trip_distance FROM trip_fact WHERE trip_distance <= 0"""

SAME_LOCATION_ROWS_SQL = f"""WITH {_FACT_CTES}
SELECT service_type, tripid, pickup_locationid FROM trip_fact WHERE pickup_locationid = dropoff_locationid"""


def _staged_checks(staged: str, dropoff_severity: str) -> str:
    return f"""WITH staged AS ({staged}),
counts AS (
    SELECT 'tripid_not_null' AS check_name, 'warn' AS severity,
           (SELECT count(*) FROM staged WHERE tripid IS NULL) AS failures
    UNION ALL SELECT 'tripid_unique', 'warn',
           (SELECT count(*) FROM (SELECT tripid FROM staged WHERE tripid IS NOT NULL
                                  GROUP BY tripid HAVING count(*) > 1))
    UNION ALL SELECT 'pickup_locationid_in_zones', 'warn',
           (SELECT count(*) FROM staged s WHERE s.pickup_locationid IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.pickup_locationid))
    UNION ALL SELECT 'dropoff_locationid_in_zones', '{dropoff_severity}',
           (SELECT count(*) FROM staged s WHERE s.dropoff_locationid IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.dropoff_locationid))
    UNION ALL SELECT 'payment_type_accepted', 'warn',
           (SELECT count(DISTINCT payment_type) FROM staged
            WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)))
SELECT check_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts"""


GREEN_TRIP_CHECKS_SQL = _staged_checks(STAGED_GREEN_TRIPS_SQL, "error")
YELLOW_TRIP_CHECKS_SQL = _staged_checks(STAGED_YELLOW_TRIPS_SQL, "warn")

REVENUE_MART_CHECKS_SQL = f"""WITH revenue AS ({MONTHLY_ZONE_REVENUE_SQL}),
counts AS (SELECT count(*) FILTER (WHERE revenue_monthly_total_amount IS NULL) AS failures FROM revenue)
SELECT 'revenue_monthly_total_amount_not_null' AS check_name, CAST(failures AS BIGINT) AS failures,
       'error' AS severity, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts"""

TRIP_CHECK_REPORT_SQL = f"""SELECT 'stage_green_trips' AS model, * FROM ({GREEN_TRIP_CHECKS_SQL})
UNION ALL SELECT 'stage_yellow_trips', * FROM ({YELLOW_TRIP_CHECKS_SQL})
UNION ALL SELECT 'monthly_zone_revenue', * FROM ({REVENUE_MART_CHECKS_SQL})"""

TRIP_SOURCE_FRESHNESS_SQL = """WITH newest AS (
    SELECT 'green_tripdata' AS source, timezone('UTC', max(lpep_pickup_datetime)) AS newest FROM green_tripdata
    UNION ALL SELECT 'yellow_tripdata', timezone('UTC', max(tpep_pickup_datetime)) FROM yellow_tripdata
    UNION ALL SELECT 'fhv_tripdata', timezone('UTC', max(pickup_datetime)) FROM fhv_tripdata)
SELECT source, newest, date_diff('second', newest, TIMESTAMP '2021-01-01 00:00:00') AS age_seconds,
       CASE WHEN newest IS NULL OR date_diff('second', newest, TIMESTAMP '2021-01-01 00:00:00') > 21600
            THEN 'error' ELSE 'pass' END AS status
FROM newest"""

# Rows that reach a step count for it, and against the step before.
TRIP_LOAD_RECONCILIATION_SQL = f"""WITH {_FACT_CTES},
raw AS (
    SELECT 'Green' AS service_type, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime, VendorID,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount FROM green_tripdata
    UNION ALL
    SELECT 'Yellow', timezone('UTC', tpep_pickup_datetime), VendorID, CAST(total_amount AS DECIMAL(38,9)) FROM yellow_tripdata),
staged AS (
    SELECT 'Green' AS service_type, pickup_datetime, total_amount FROM staged_green
    UNION ALL SELECT 'Yellow', pickup_datetime, total_amount FROM staged_yellow),
counted AS (
    SELECT service_type, pickup_datetime, 'no_vendor' AS fate, 1 AS n, total_amount FROM raw WHERE VendorID IS NULL
    UNION ALL SELECT service_type, pickup_datetime, 'repeated', 1, total_amount FROM raw WHERE VendorID IS NOT NULL
    UNION ALL SELECT service_type, pickup_datetime, 'repeated', -1, -total_amount FROM staged
    UNION ALL SELECT service_type, pickup_datetime, 'unknown_zone', 1, total_amount FROM staged
    UNION ALL SELECT service_type, pickup_datetime, 'unknown_zone', -1, -total_amount FROM trip_fact
    UNION ALL SELECT service_type, pickup_datetime, 'kept', 1, total_amount FROM trip_fact)
SELECT service_type, date_trunc('month', pickup_datetime) AS pickup_month, fate,
       CAST(sum(n) AS BIGINT) AS row_count, sum(total_amount) AS total_amount
FROM counted GROUP BY ALL HAVING sum(n) > 0"""

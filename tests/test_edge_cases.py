"""Edge cases of the models on small rows built here; every trip and order is made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.functions import columns as C
from meterline.operators.keyed_table import compact, read_keyed, upsert
from meterline.plans import marts, shop, trip_checks, trips
from meterline.sources.raw import TOPIC_RECORD_SCHEMA
from meterline.streaming import codec

T0 = dt.datetime(2019, 10, 1, 10, 0, 0)

GREEN_COLUMNS = (
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, store_and_fwd_flag string, "
    "RatecodeID int, PULocationID int, DOLocationID int, passenger_count int, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)


def green(spark, rows):
    """Green trips from (vendor, pickup, dropoff, pu, do, distance, fare, payment_type) tuples."""
    full = [
        (v, p, d, "N", 1, pu, do, 1, dist, fare, 0.0, 0.5, 0.0, 0.0, None, 0.3, (fare or 0) + 0.8, pay, 1, 0.0)
        for v, p, d, pu, do, dist, fare, pay in rows
    ]
    return spark.createDataFrame(full, GREEN_COLUMNS)


def zones(spark):
    return spark.createDataFrame(
        [(1, "Queens", "A", "Boro Zone"), (2, "Unknown", "B", None), (3, None, None, None), (4, "Bronx", "C", "EWR")],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def test_dedup_keeps_earliest_dropoff_and_drops_null_vendor(spark):
    raw = green(spark, [
        (1, T0, T0 + dt.timedelta(minutes=9), 1, 1, 1.0, 5.0, 1),
        (1, T0, T0 + dt.timedelta(minutes=5), 1, 1, 1.0, 5.0, 1),
        (None, T0, T0 + dt.timedelta(minutes=1), 1, 1, 1.0, 5.0, 1),
    ])
    for parts in (1, 3):
        staged = trips.stage_green_trips(raw.repartition(parts)).collect()
        assert len(staged) == 1 and staged[0]["dropoff_datetime"] == T0 + dt.timedelta(minutes=5)


def test_trip_id_is_the_md5_of_vendor_and_utc_pickup(spark):
    row = spark.range(1).select(C.trip_id(F.lit(1), F.lit(dt.datetime(2019, 10, 1)))).first()[0]
    assert row == "7e19ab1590da4012f29e43cb8812a5e4"


def test_safe_casts_and_labels(spark):
    row = spark.range(1).select(
        C.safe_cast_int(F.lit("7")).alias("a"),
        C.safe_cast_int(F.lit("x")).alias("b"),
        C.safe_cast_int(F.lit("1.0")).alias("c"),
        C.round_half_away_int(F.lit(1.5)).alias("d"),
        C.round_half_away_int(F.lit(2.5)).alias("e"),
        C.payment_type_label(F.lit(1)).alias("f"),
        C.payment_type_label(F.lit(7)).alias("g"),
        C.payment_type_label(F.lit(None).cast("int")).alias("h"),
    ).first()
    assert tuple(row) == (7, None, None, 2, 3, "Credit card", "EMPTY", "EMPTY")


def test_minute_boundaries_count_crossed_minutes(spark):
    start, end = dt.datetime(2020, 6, 1, 10, 0, 59), dt.datetime(2020, 6, 1, 10, 1, 1)
    assert spark.range(1).select(C.minute_boundaries(F.lit(start), F.lit(end))).first()[0] == 1


def test_percent_change_is_null_for_zero_or_null_base(spark):
    row = spark.range(1).select(
        C.percent_change(F.lit(Decimal("150")), F.lit(Decimal("100"))),
        C.percent_change(F.lit(Decimal("150")), F.lit(Decimal("0"))),
        C.percent_change(F.lit(Decimal("150")), F.lit(None).cast("decimal(38,9)")),
    ).first()
    assert tuple(row) == (50.0, None, None)


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    row = spark.range(1).select(
        C.cents_to_dollars(F.lit(-1005), 1), C.cents_to_dollars(F.lit(1005), 1), C.cents_to_dollars(F.lit(-250))
    ).first()
    assert tuple(row) == (Decimal("-10.1"), Decimal("10.1"), Decimal("-2.50"))


def test_valid_trips_keep_cash_only_by_default(spark):
    raw = green(spark, [
        (1, T0, T0 + dt.timedelta(minutes=5), 1, 4, 1.0, 5.0, 1),
        (2, T0, T0 + dt.timedelta(minutes=5), 1, 4, 1.0, 5.0, 2),
    ])
    staged = trips.stage_green_trips(raw)
    fact = trips.trip_fact(staged, staged.limit(0), trips.zone_dimension(zones(spark)))
    kept = trips.valid_trips(fact).collect()
    assert [r["payment_type_description"] for r in kept] == ["Cash"]
    both = trips.valid_trips(fact, labels=("Credit card", "Cash")).count()
    assert both == 2


def test_fare_filter_keeps_every_cash_trip(spark):
    april = dt.datetime(2020, 4, 2)
    raw = green(spark, [
        (1, april, april, 1, 1, 1.0, -5.0, 1),
        (2, april, april, 1, 1, 1.0, -5.0, 2),
        (2, april + dt.timedelta(hours=1), april, 1, 1, 1.0, 7.0, 2),
    ])
    staged = trips.stage_green_trips(raw)
    out = marts.monthly_fare_percentiles(staged, staged.limit(0)).collect()
    assert len(out) == 1 and out[0]["max_fare"] == 7.0
    strict = marts.monthly_fare_percentiles(staged, staged.limit(0), validate_cash=True).collect()
    assert strict[0]["max_fare"] == 7.0 and strict[0]["p90"] == 7.0


def test_zone_join_drops_unknown_null_and_missing_zones(spark):
    raw = green(spark, [
        (1, T0, T0, 1, 2, 1.0, 5.0, 1),
        (1, T0 + dt.timedelta(seconds=1), T0, 1, 3, 1.0, 5.0, 1),
        (1, T0 + dt.timedelta(seconds=2), T0, 1, 9, 1.0, 5.0, 1),
        (1, T0 + dt.timedelta(seconds=3), T0, 1, 4, 1.0, 5.0, 1),
    ])
    staged = trips.stage_green_trips(raw)
    fact = trips.trip_fact(staged, staged.limit(0), trips.zone_dimension(zones(spark))).collect()
    assert [(r["pickup_zone"], r["dropoff_zone"]) for r in fact] == [("A", "C")]


def test_percentile_interpolates_between_neighbours(spark):
    df = spark.createDataFrame([("g", Decimal("1.01")), ("g", Decimal("2.02")), ("g", None)], "k string, v decimal(38,9)")
    from meterline.operators.percentiles import exact_percentiles

    got = exact_percentiles(df, ["k"], "v", [0.97], ["p97"]).first()["p97"]
    assert got == pytest.approx(1.9897)


def test_growth_looks_four_rows_back_and_ranks_null_last(spark):
    def q(y, m):
        return dt.datetime(y, m, 15)

    quarters = [q(2018, 10), q(2019, 1), q(2019, 4), q(2019, 10), q(2020, 1), q(2020, 4), q(2020, 7)]
    amounts = [100.0, 200.0, 0.0, 400.0, 150.0, 300.0, 50.0]
    rows = [(1, t, t, 1, 4, 1.0, a - 0.8, 1) for t, a in zip(quarters, amounts)]
    staged = trips.stage_green_trips(green(spark, rows))
    fact = trips.trip_fact(staged, staged.limit(0), trips.zone_dimension(zones(spark)))
    got = {r["year_quarter"]: (r["yoy"], r["rn"]) for r in marts.quarterly_revenue_growth(fact).collect()}
    # 2019-3 is missing, so 2020-1 is four rows after 2018-4; 2020-3 lands on 2019-2's zero revenue.
    assert got == {"2020-1": (50.0, 1), "2020-2": (50.0, 2), "2020-3": (None, 3)}
    cal = {r["year_quarter"]: (r["yoy"], r["rn"]) for r in marts.quarterly_revenue_growth_calendar(fact).collect()}
    assert cal == {"2020-1": (-25.0, 1), "2020-2": (None, 2), "2020-3": (None, 3)}


def test_second_slowest_needs_two_destinations(spark):
    fact = spark.createDataFrame(
        [("SoHo", "X", 1, 2, T0, T0 + dt.timedelta(seconds=100)),
         ("SoHo", "Y", 1, 3, T0, T0 + dt.timedelta(seconds=50)),
         ("Newark Airport", "X", 4, 2, T0, T0 + dt.timedelta(seconds=10))],
        "pickup_zone string, dropoff_zone string, pulocationid int, dolocationid int, "
        "pickup_datetime timestamp, dropoff_datetime timestamp",
    )
    out = marts.fhv_travel_time_ranking(fact, month="2019-10").collect()
    assert [(r["pickup_zone"], r["dropoff_zone"]) for r in out] == [("SoHo", "Y")]


def test_orders_without_payments_and_customers_without_orders(spark):
    orders = spark.createDataFrame(
        [(1, 10, dt.date(2018, 1, 5), "completed"), (2, 10, dt.date(2018, 2, 5), "returned")],
        "id bigint, user_id bigint, order_date date, status string",
    )
    payments = spark.createDataFrame(
        [(1, 2, "coupon", "fail", 500, dt.date(2018, 2, 5))],
        "id bigint, orderid bigint, paymentmethod string, status string, amount bigint, created date",
    )
    customers = spark.createDataFrame([(10, "A", "B"), (11, "C", "D")], "id bigint, first_name string, last_name string")
    o, p, c = shop.stage_orders(orders), shop.stage_payments(payments), shop.stage_customers(customers)
    fact = {r["order_date"]: (r["order_id"], r["amount"]) for r in shop.order_fact(o, p).collect()}
    assert fact == {dt.date(2018, 1, 5): (None, Decimal("0.00")), dt.date(2018, 2, 5): (2, Decimal("0.00"))}
    dims = {r["customer_id"]: r for r in shop.customer_dimension(c, o, shop.order_fact(o, p)).collect()}
    assert dims[11]["number_of_orders"] == 0 and dims[11]["lifetime_value"] is None
    assert dims[11]["first_order_date"] is None
    assert dims[10]["number_of_orders"] == 2 and dims[10]["lifetime_value"] == Decimal("0.00")


def test_only_not_null_check_fails_on_null_values(spark):
    staged = spark.createDataFrame(
        [(None, 1, 1, 1), (None, 1, 1, 1)],
        "tripid string, pickup_locationid bigint, dropoff_locationid bigint, payment_type bigint",
    )
    report = {r["check_name"]: r["failures"] for r in trip_checks.green_trip_checks(staged, zones(spark)).collect()}
    assert report == {
        "tripid_not_null": 2, "tripid_unique": 0, "pickup_locationid_in_zones": 0,
        "dropoff_locationid_in_zones": 0, "payment_type_accepted": 0,
    }


def records(spark, values):
    rows = [("green_tripdata", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_json_with_nan_decodes_and_cut_off_text_is_quarantined(spark):
    # Made-up topic values: one with a bare NaN and an extra field, one cut off.
    good = b'{"lpep_pickup_datetime": "2019-10-01 10:00:00", "PULocationID": 3, "passenger_count": NaN, "x": 1}'
    decoded = codec.decode_trip_messages(records(spark, [good, b"{oops", b"[1, 2]", b'{"PULocationID": "abc"}']))
    assert [r["msg_offset"] for r in codec.decoded_rows(decoded).collect()] == [0]
    assert sorted(r["msg_offset"] for r in codec.quarantined_rows(decoded).collect()) == [1, 2, 3]
    with pytest.raises(Exception, match="undecodable"):
        codec.strict_rows(decoded).collect()


def test_published_messages_decode_back_to_the_trip(spark):
    raw = green(spark, [(1, T0, T0 + dt.timedelta(minutes=5), 7, 8, 2.5, 5.0, 1)]).withColumn(
        "passenger_count", F.lit(None).cast("int")
    )
    encoded = codec.encode_trip_messages(raw)
    text = encoded.select(F.col("value").cast("string")).first()[0]
    assert '"passenger_count":null' in text
    typed = codec.decoded_rows(codec.decode_trip_messages(
        encoded.select(F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"), "value")
    )).first()
    assert (typed["lpep_pickup_datetime"], typed["PULocationID"], typed["DOLocationID"]) == (T0, 7, 8)


def test_upsert_replays_change_nothing_and_new_counts_replace(spark, scratch):
    path = os.path.join(scratch, f"keyed-{uuid.uuid4().hex[:8]}")
    batch = spark.createDataFrame([(1, 1, 5), (1, 2, 7)], "a int, b int, n bigint")
    upsert(batch, path, ["a", "b"], 0)
    upsert(batch, path, ["a", "b"], 0)
    upsert(batch, path, ["a", "b"], 1)
    assert sorted(tuple(r) for r in read_keyed(spark, path, ["a", "b"]).collect()) == [(1, 1, 5), (1, 2, 7)]
    upsert(spark.createDataFrame([(1, 2, 8)], "a int, b int, n bigint"), path, ["a", "b"], 2)
    assert sorted(tuple(r) for r in read_keyed(spark, path, ["a", "b"]).collect()) == [(1, 1, 5), (1, 2, 8)]
    compacted = compact(spark, path, path + "-compacted", ["a", "b"])
    assert sorted(tuple(r) for r in compacted.collect()) == [(1, 1, 5), (1, 2, 8)]

"""The paged JSON API source, served from files the test writes; the rides are made up."""

from __future__ import annotations

import json
import os
import uuid

from meterline.plans import rides
from meterline.sources.paged_api import last_page, read_pages


def ride(i):
    return {
        "vendor_name": "VTS" if i % 2 else "CMT",
        "Trip_Pickup_DateTime": "2020-06-01 10:00:59",
        "Trip_Dropoff_DateTime": "2020-06-01T10:11:01Z" if i % 3 == 0 else "2020-06-01 10:11:01",
        "Passenger_Count": None if i % 5 == 0 else 1,
        "Trip_Distance": 1.5,
        "Start_Lon": 0.0, "Start_Lat": 0.0, "End_Lon": -73.9, "End_Lat": 40.7,
        "Rate_Code": None, "store_and_forward": None,
        "Payment_Type": ["Credit", "CASH", "Cash"][i % 3],
        "Fare_Amt": 8.5, "surcharge": 0.5, "mta_tax": 0.5, "Tolls_Amt": 0.0, "Total_Amt": 9.5,
        **({} if i % 4 == 0 else {"Tip_Amt": 1.0}),
    }


def write_pages(scratch, pages):
    folder = os.path.join(scratch, f"api-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    for n, body in pages.items():
        with open(os.path.join(folder, f"page_{n}.json"), "w") as f:
            f.write(body)
    return "file://" + folder + "/page_{page}.json"


def test_last_page_found_by_doubling_and_bisection(scratch):
    url = write_pages(scratch, {n: json.dumps([ride(n)]) for n in range(1, 38)} | {38: "[]"})
    assert last_page(url) == 37


def test_pages_flatten_into_rides(spark, scratch):
    pages = {n: json.dumps([ride(10 * n + i) for i in range(3)]) for n in range(1, 21)}
    pages[21] = "[]"
    pages[22] = json.dumps([ride(999)])  # past the end of the listing: never fetched
    url = write_pages(scratch, pages)
    fetched = read_pages(spark, url)
    assert sorted(r["page_no"] for r in fetched.collect())[:21] == list(range(1, 22))
    flat = rides.flatten_rides(fetched)
    assert flat.count() == 60
    assert "rate_code" not in flat.columns and "store_and_forward" not in flat.columns
    assert flat.where("trip_dropoff_date_time IS NULL").count() == 0
    assert rides.average_ride_minutes(flat).first()["avg_minutes"] == 11.0


def test_empty_listing_reads_nothing(spark, scratch):
    url = write_pages(scratch, {1: "[]"})
    assert rides.flatten_rides(read_pages(spark, url)).count() == 0


def test_live_ingest_appends_rides(spark, scratch):
    from meterline.jobs.messages import ride_api_ingest_live

    pages = {n: json.dumps([ride(n)]) for n in range(1, 6)} | {6: "[]"}
    url = write_pages(scratch, pages)
    table = os.path.join(scratch, f"rides-{uuid.uuid4().hex[:8]}")
    ride_api_ingest_live(spark, url, table)
    assert ride_api_ingest_live(spark, url, table).count() == 10

"""Named queries over the trip topic and the paged ride API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.config import configure, run_folder
from meterline.plans import listing, rides, topic
from meterline.sources.paged_api import read_pages
from meterline.sources.raw import read_table
from meterline.sources.topic import publish
from meterline.streaming import codec

# Location pair and time window of the session drill-down.
DRILLDOWN = (75, 74, "2019-10-05 00:00:00", "2019-10-12 00:00:00")


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return codec.decoded_rows(codec.decode_trip_messages(read_table(spark, folder, "trip_messages")))


def decode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable topic record with its four typed fields."""
    configure(spark)
    return _decoded(spark, folder)


def quarantined_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that do not decode, with partition, offset and raw value."""
    configure(spark)
    return codec.quarantined_rows(codec.decode_trip_messages(read_table(spark, folder, "trip_messages")))


def topic_record_display(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record as text and as the consumer's display line."""
    configure(spark)
    return codec.record_display(read_table(spark, folder, "trip_messages"))


def trip_sessions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute sessions per location pair over the whole topic."""
    configure(spark)
    return topic.trip_sessions(_decoded(spark, folder))


def top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sessions with the most trips."""
    configure(spark)
    return topic.top_sessions(topic.trip_sessions(_decoded(spark, folder)))


def session_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of pair 75 to 74 between 5 and 12 October 2019, in pickup order."""
    configure(spark)
    return topic.session_drilldown(_decoded(spark, folder), *DRILLDOWN)


def approx_busiest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Location pairs carrying at least one percent of topic trips."""
    configure(spark)
    return topic.busiest_pairs(_decoded(spark, folder))


def session_gaps_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the seconds between consecutive dropoffs of each location pair."""
    configure(spark)
    return topic.session_gaps(_decoded(spark, folder))


def topic_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Received, undecodable, redelivered and late records per topic partition and day."""
    configure(spark)
    return topic.delivery_report(codec.decode_trip_messages(read_table(spark, folder, "trip_messages")))


def publish_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every raw green trip to the trip topic; return the published records."""
    configure(spark)
    records = codec.encode_trip_messages(read_table(spark, folder, "green_tripdata"))
    published = publish(records, f"{run_folder(spark, 'publish_trip_messages')}/green_tripdata")
    return published.select("topic", "key", "value")


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return rides.flatten_rides(read_table(spark, folder, "ride_pages"))


def ride_api_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the stored ride pages and append the rides to a rides table; return the table."""
    configure(spark)
    pages = read_table(spark, folder, "ride_pages")
    return rides.ingest_rides(pages, f"{run_folder(spark, 'ride_api_ingest')}/rides")


def ride_api_ingest_live(spark: SparkSession, url_template: str, table_path: str) -> DataFrame:
    """Fetch the ride API's pages (``url_template`` with ``{page}``) and append their rides to ``table_path``."""
    configure(spark)
    return rides.ingest_rides(read_pages(spark, url_template), table_path)


def ride_listing_sync_live(spark: SparkSession, url_template: str, path: str) -> int:
    """Load the rides that the API lists since the last run into the table at ``path``; return how many."""
    configure(spark)
    return listing.sync_rides(spark, lambda first: read_pages(spark, url_template, first), path)


def average_ride_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minute boundaries crossed per ingested ride."""
    configure(spark)
    return rides.average_ride_minutes(_rides(spark, folder))

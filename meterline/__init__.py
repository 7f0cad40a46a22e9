"""meterline: a Spark-native trip and shop warehouse.

The package turns raw taxi trips, a zone lookup, for-hire trips, a trip message
topic, a paged ride API and a small shop's orders into staged tables, facts,
marts, data checks and streaming sessions, all as Spark DataFrame plans.

Layout:

* ``sources``    readers and writers for Parquet, CSV, JSON pages and topics
* ``functions``  column expressions shared by the models
* ``operators``  reusable relational steps (dedup, tagged unions, role joins,
                 percentiles, sessions, keyed upserts, checks)
* ``plans``      the warehouse models and analyses, DataFrame in, DataFrame out
* ``streaming``  the Structured Streaming jobs over the trip topic
* ``jobs``       one callable per named query, taking a session and a folder
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

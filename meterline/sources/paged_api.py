"""A paged JSON API as a Spark data source: numbered pages, no known total.

The API serves page ``n`` at a URL template such as
``https://host/rides?page={page}``; a listing ends with an empty page
(``[]``) or a missing one. The reader finds the last page on the driver with
O(log n) probes (doubling, then bisection), which assumes pages are numbered
without gaps, then splits the page numbers into ranges that executors fetch
in parallel, each with a bounded number of retries. Each row is one page:
``page_no`` and the raw ``body``, the same shape as a table of stored pages,
so the ride flattening reads either. Empty pages are read too, and
``read_pages`` stops at the first one even when the API serves pages past it.

Register once per session with ``register(spark)``, then::

    spark.read.format("paged_json").option("url", template).load()
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# A JSON array with nothing in it, which ends a listing.
EMPTY_PAGE = r"^\s*(\[\s*\])?\s*$"

PAGE_SCHEMA = "page_no bigint, body string"

# Pages one executor task fetches.
PAGES_PER_TASK = 16

# Attempts per page before the read fails.
FETCH_ATTEMPTS = 4


def fetch_page(template: str, page: int, attempts: int = FETCH_ATTEMPTS, timeout: float = 30.0) -> str | None:
    """Body of ``page``, or None when the page does not exist; retries transient errors."""
    url = template.format(page=page)
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            if attempt == attempts - 1:
                raise
        except FileNotFoundError:
            return None
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError):
                return None
            if attempt == attempts - 1:
                raise
        time.sleep(0.5 * 2**attempt)
    return None


def is_empty(body: str | None) -> bool:
    return body is None or body.strip() in ("", "[]")


def last_page(template: str, first: int = 1) -> int:
    """Number of the last non-empty page, or ``first - 1`` when the first is empty."""
    if is_empty(fetch_page(template, first)):
        return first - 1
    low, step = first, 1
    while not is_empty(fetch_page(template, low + step)):
        low, step = low + step, step * 2
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        if is_empty(fetch_page(template, mid)):
            high = mid
        else:
            low = mid
    return low


@dataclass
class PageRange(InputPartition):
    first: int
    last: int
    filled: int
    """Last page with rides; a page up to here must exist."""


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        self.first = int(options.get("first_page", 1))
        self.per_task = int(options.get("pages_per_task", PAGES_PER_TASK))

    def partitions(self):
        filled = last_page(self.template, self.first)
        end = filled + 1
        return [
            PageRange(start, min(start + self.per_task - 1, end), filled)
            for start in range(self.first, end + 1, self.per_task)
        ]

    def read(self, partition):
        for page in range(partition.first, partition.last + 1):
            body = fetch_page(self.template, page)
            if body is not None:
                yield (page, body)
            elif page <= partition.filled:
                raise FileNotFoundError(f"page {page} is missing, though the listing goes on to {partition.filled}")


class PagedJsonSource(DataSource):
    """Spark data source ``paged_json``: one row per page of a paged JSON API."""

    @classmethod
    def name(cls):
        return "paged_json"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``paged_json`` format available in this session."""
    spark.dataSource.register(PagedJsonSource)


def read_pages(spark: SparkSession, url_template: str, first_page: int = 1) -> DataFrame:
    """The API's pages through the first empty one, fetched by executors in ranges."""
    register(spark)
    pages = (
        spark.read.format("paged_json")
        .option("url", url_template)
        .option("first_page", str(first_page))
        .load()
    )
    end = pages.where(F.col("body").rlike(EMPTY_PAGE)).agg(F.min("page_no")).scalar()
    return pages.where(end.isNull() | (F.col("page_no") <= end))

"""Paginated GeoJSON address feeds, backed by an HTTP feature service or by saved pages.

A feed provides a feature count and the page contents, optionally filtered by municipality.
Executors fetch the pages in parallel and Spark decodes them.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.schemas import LONG, TEXT, struct
from lotline.sources import files

# Maximum number of features that the service returns per request.
PAGE_SIZE = 10_000

PAGE_SCHEMA = struct(page_offset=LONG, body=TEXT)


class FeedError(RuntimeError):
    """Raised when the feed fails to return the expected data."""


class Feed(Protocol):
    """A source of address features in pages of `page_size`."""

    page_size: int

    def count(self, spark: SparkSession, municipality: str | None) -> int:
        """Return the feature count for `municipality`, or the total if it is None."""

    def pages(
        self, spark: SparkSession, municipality: str | None, count: int
    ) -> DataFrame:
        """Return the pages covering `count` features, as `page_offset` and a GeoJSON `body`."""


def http_get(url: str, timeout: float) -> str:
    """Send a GET request and return the response body, raising on any failure."""
    with urlopen(url, timeout=timeout) as response:
        return response.read().decode()


@dataclass(frozen=True)
class FeatureService:
    """Client for the query endpoint of a feature service.

    At most `connections` requests run concurrently. A failed request is retried with exponential
    backoff before its task fails. `fetch` can be overridden, for example to add authentication.
    """

    url: str
    page_size: int = PAGE_SIZE
    connections: int = 8
    timeout: float = 120.0
    attempts: int = 4
    first_pause: float = 1.0
    fetch: Callable[[str, float], str] = http_get

    def count(self, spark: SparkSession, municipality: str | None) -> int:
        """Query the service for the number of matching features."""
        return json.loads(self._ask("count", municipality, returnCountOnly="true"))[
            "count"
        ]

    def pages(
        self, spark: SparkSession, municipality: str | None, count: int
    ) -> DataFrame:
        """Fetch the pages on the executors, holding one page in memory per task."""

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in batch.column("id").to_pylist():
                    body = self._page(municipality, offset)
                    yield pa.record_batch({"page_offset": [offset], "body": [body]})

        offsets = spark.range(0, count, self.page_size, self.connections)
        return offsets.mapInArrow(fetch_pages, PAGE_SCHEMA)

    def _page(self, municipality: str | None, offset: int) -> str:
        return self._ask(
            "features",
            municipality,
            outFields="*",
            orderByFields="OBJECTID",
            resultOffset=offset,
            resultRecordCount=self.page_size,
        )

    def _ask(
        self, expected_key: str, municipality: str | None, **params: str | int
    ) -> str:
        query = urlencode(
            {"where": _build_where_clause(municipality), "f": "geojson", **params}
        )
        url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                body = self.fetch(url, self.timeout)
                # Feature services report their own errors as JSON with status 200.
                if expected_key in json.loads(body):
                    return body
                last_error = f"the answer has no {expected_key!r}"
            except (OSError, HTTPException, ValueError) as error:
                last_error = repr(error)
        raise FeedError(
            f"gave up on {query} after {self.attempts} attempts: {last_error}"
        )


def _build_where_clause(municipality: str | None) -> str:
    if municipality is None:
        return "1=1"
    escaped = municipality.replace("'", "''")
    return f"MCDNAME='{escaped}'"


@dataclass(frozen=True)
class SavedPageFeed:
    """A feed that reads saved feature service responses.

    Each scope has a subdirectory with `count.json` and one file per page in `pages/page_offset=<n>/`.
    """

    root: str
    page_size: int = PAGE_SIZE

    def scope(self, municipality: str | None) -> str:
        """Return the directory of saved responses for a municipality, or for the whole county."""
        name = "all" if municipality is None else f"only-{quote_plus(municipality)}"
        return f"{self.root}/{name}"

    def count(self, spark: SparkSession, municipality: str | None) -> int:
        """Read the saved feature count."""
        return json.loads(
            files.read_text(spark, f"{self.scope(municipality)}/count.json")
        )["count"]

    def pages(
        self, spark: SparkSession, municipality: str | None, count: int
    ) -> DataFrame:
        """Read the saved pages whose offset is less than `count`."""
        if count == 0:
            return spark.range(0).select(
                F.col("id").alias("page_offset"), F.lit("").alias("body")
            )
        saved_pages = spark.read.schema(struct(body=TEXT, page_offset=LONG)).text(
            f"{self.scope(municipality)}/pages", wholetext=True
        )
        return saved_pages.filter(F.col("page_offset") < count).select(
            *PAGE_SCHEMA.names
        )

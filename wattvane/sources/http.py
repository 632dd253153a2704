"""Send HTTP requests from the executors and record every result, including failures."""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.functions.json_values import with_parsed_json
from wattvane.session import repartition_for_compute
from wattvane.storage import materialize


class Reply(NamedTuple):
    """An HTTP response. Both fields are ``None`` if no response was received."""

    status: int | None
    content: bytes | None


# Fetches a single URL.
Transport = Callable[[str], Reply]
# Maps a DataFrame of requests to their responses, like ``fetch``.
Service = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HttpGet:
    """The default transport: HTTP GET, retried on no response, rate limiting or a server error.

    ``credentials`` maps a host name to query parameters such as an API key. They are added at
    request time and only for that host, so they never leak into tables or to other servers.
    """

    credentials: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __call__(self, url: str) -> Reply:
        response = self._get(url)
        for retry in range(self.attempts - 1):
            if not is_transient(response.status):
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._get(url)
        return response

    def _get(self, url: str) -> Reply:
        try:
            parts = urlsplit(url)
            # URLs can also come from responses, so they must not be able to reference local files.
            if parts.scheme not in ("http", "https"):
                return Reply(None, None)
            query = filter(
                None, [parts.query, urlencode(self.credentials.get(parts.hostname, {}))]
            )
            authenticated_url = parts._replace(query="&".join(query)).geturl()
            with urlopen(authenticated_url, timeout=self.timeout_seconds) as response:
                return Reply(response.status, response.read())
        except HTTPError as error:
            return Reply(error.code, None)
        except (OSError, HTTPException, ValueError):
            return Reply(None, None)


def is_transient(status: int | None) -> bool:
    """Return whether ``status`` indicates a retryable failure."""
    return status is None or status == HTTPStatus.TOO_MANY_REQUESTS or status >= 500


def is_ok() -> Column:
    """Return a predicate for HTTP 200 responses, which is null if no response was received."""
    return F.col("http_status") == HTTPStatus.OK.value


def body_if_ok() -> Column:
    """Return ``body`` for successful requests and null otherwise."""
    return F.when(is_ok(), F.col("body"))


def fetch(requests: DataFrame, transport: Transport, in_flight: int = 8) -> DataFrame:
    """Fetch each row's ``url``, adding ``http_status`` and binary ``content`` columns.

    Each task runs up to ``in_flight`` concurrent requests and buffers at most that many responses.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                for start in range(0, len(batch), in_flight):
                    chunk = batch.slice(start, in_flight)
                    yield _with_replies(
                        chunk, list(pool.map(transport, chunk["url"].to_pylist()))
                    )

    return repartition_for_compute(requests, "url").mapInArrow(
        fetch_partition, _extend_schema(requests, _REPLY_SCHEMA)
    )


def with_body(responses: DataFrame) -> DataFrame:
    """Add a ``body`` column with ``content`` decoded as UTF-8."""
    return responses.withColumn(
        "body", F.make_valid_utf8(F.col("content").cast("string"))
    )


def fetch_pages(windows: DataFrame, service: Service) -> DataFrame:
    """Paginate each window's ``address`` with page size ``page_limit``, returning one row per page.

    Adds ``page_offset``, ``http_status`` and ``body``. A window stops at its first partial,
    malformed or failed page, which is included in the result. All windows advance one page per
    iteration, and each iteration is materialized, so losing an executor repeats at most one
    request per window.
    """
    url = F.format_string(
        "%s&limit=%d&offset=%d", "address", "page_limit", "page_offset"
    )
    is_full = (F.col("page_limit") > 0) & (
        F.array_size("document.records") >= F.col("page_limit")
    )
    pending_df = windows.withColumn("page_offset", F.lit(0))
    page_dfs = []
    while not page_dfs or not pending_df.isEmpty():
        responses = with_body(service(pending_df.withColumn("url", url)))
        parsed_df = with_parsed_json(responses, body_if_ok(), "records ARRAY<VARIANT>")
        pages = materialize(
            parsed_df.select(
                *pending_df.columns, "http_status", "body", is_full.alias("is_full")
            )
        )
        page_dfs.append(pages.drop("is_full"))
        pending_df = pages.where("is_full").select(*pending_df.columns)
        pending_df = pending_df.withColumn(
            "page_offset", F.col("page_offset") + F.col("page_limit")
        )
    return reduce(DataFrame.union, page_dfs)


_REPLY_SCHEMA = "http_status INT, content BINARY"


def _extend_schema(df: DataFrame, columns: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns)])


def _with_replies(requests: pa.RecordBatch, responses: list[Reply]) -> pa.RecordBatch:
    statuses = pa.array([response.status for response in responses], pa.int32())
    contents = pa.array([response.content for response in responses], pa.binary())
    return requests.append_column("http_status", statuses).append_column(
        "content", contents
    )

"""Fetch URLs on the executors and persist the raw responses before parsing."""

from __future__ import annotations

import base64
import gzip
import http.client
import os
import re
import sys
import threading
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from feedmill.sources.responses import is_request_failed
from feedmill.storage.scratch import scratch_folder
from feedmill.storage.warehouse import Warehouse

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[..., tuple[int, str | None]]

_DEFAULT_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "feedmill",
}
_READ_CHUNK_BYTES = 1 << 16

_RESPONSE_SCHEMA = StructType(
    [
        StructField("fetched_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)
_RESPONSE_ARROW_TYPES = (pa.timestamp("us"), pa.int32(), pa.string(), pa.string())
_MAX_BUFFERED_RESPONSES = 256


class FeedError(ValueError):
    """Raised when a feed can't be fetched as configured."""


class RequestError(OSError):
    """Raised when a request fails in strict mode."""


class ResponseDecodeError(ValueError):
    """Raised when a response body can't be decoded to text. Carries the HTTP ``status``."""

    def __init__(self, status: int, reason: Exception):
        super().__init__(f"{type(reason).__name__}: {reason}")
        self.status = status


@dataclass(frozen=True)
class Headers:
    """Additional request headers and ``user:password`` credentials for basic authentication.

    ``${NAME}`` placeholders are resolved from environment variables when a fetch starts, which
    keeps secrets out of configs, storage and messages.
    """

    templates: tuple[tuple[str, str], ...] = ()
    basic_auth: str | None = None

    def resolve(self) -> dict[str, str]:
        headers = {
            name: _expand_env_vars(name, template) for name, template in self.templates
        }
        if self.basic_auth:
            credentials = _expand_env_vars("basic_auth", self.basic_auth).encode()
            headers["Authorization"] = f"Basic {base64.b64encode(credentials).decode()}"
        for name, value in headers.items():
            if not (value.isascii() and value.isprintable()):
                raise FeedError(f"header {name} must be printable ASCII")
        return headers


def _expand_env_vars(name: str, template: str) -> str:
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], template)
    except KeyError as missing_var:
        raise FeedError(
            f"{name} needs the environment variable {missing_var}"
        ) from None


def http_get(
    url: str, timeout: float, headers: Mapping[str, str] | None = None
) -> tuple[int, str | None]:
    """Send a GET request and return the status and body. HTTP error statuses don't raise.

    ``timeout`` applies to the entire request, even if the server streams slowly. ``headers`` are
    not forwarded on redirects.
    """
    request = urllib.request.Request(url, headers=_DEFAULT_HEADERS)
    if request.type not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url}")
    for name, value in (headers or {}).items():
        request.add_unredirected_header(name, value)
    future = Future()

    def run_request() -> None:
        try:
            future.set_result(_send_request(request, timeout))
        except Exception as error:
            future.set_exception(error)

    # The socket timeout resets whenever data arrives, so the calling thread enforces the deadline.
    threading.Thread(target=run_request, daemon=True).start()
    return future.result(timeout)


def _send_request(request: urllib.request.Request, timeout: float) -> tuple[int, str]:
    deadline = time.monotonic() + timeout
    content = bytearray()
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        while chunk := response.read1(_READ_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} s")
            content += chunk
        # Unlike read1(), read() raises if the connection closed prematurely.
        content += response.read()
    try:
        if content and response.headers.get("Content-Encoding", "").lower() == "gzip":
            content = gzip.decompress(content)
        text = content.decode(response.headers.get_content_charset("utf-8"))
    except (UnicodeError, LookupError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ResponseDecodeError(response.status, error) from error
    return response.status, text.removeprefix("\ufeff")


@dataclass(frozen=True)
class Client:
    """HTTP client that sends requests from the executors.

    ``max_connections`` limits concurrent requests across the cluster. ``transport`` is called with
    a URL, the ``timeout`` in seconds and the endpoint's ``headers``, if any. It returns the status
    and body, or raises if no response is received.
    """

    timeout: float = 30.0
    max_connections: int = 64
    connections_per_task: int = 8
    transport: Transport = http_get
    headers: Mapping[str | None, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )

    def __post_init__(self) -> None:
        if (
            self.timeout <= 0
            or min(self.max_connections, self.connections_per_task) < 1
        ):
            raise ValueError(
                "the timeout and the numbers of connections must be positive"
            )

    def request(self, urls: DataFrame) -> DataFrame:
        """Request each row's ``url`` and add ``fetched_at``, ``status``, ``body`` and ``error``.

        Every evaluation of the result resends the requests, so write it once and read it back.
        """
        num_threads = min(self.connections_per_task, self.max_connections)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                        rows = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                        response_values = zip(*pool.map(self._answer, rows.to_pylist()))
                        columns = map(pa.array, response_values, _RESPONSE_ARROW_TYPES)
                        names = [*rows.schema.names, *_RESPONSE_SCHEMA.names]
                        yield pa.record_batch([*rows.columns, *columns], names=names)

        repartitioned_df = urls.repartition(self.max_connections // num_threads, "url")
        return repartitioned_df.mapInArrow(
            fetch_partition, StructType([*urls.schema, *_RESPONSE_SCHEMA])
        )

    def _answer(self, row: dict) -> tuple[datetime, int | None, str | None, str | None]:
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        headers = self.headers.get(row.get("endpoint"))
        options = {"headers": headers} if headers else {}
        try:
            return (
                requested_at,
                *self.transport(row["url"], self.timeout, **options),
                None,
            )
        except ResponseDecodeError as error:
            return requested_at, error.status, None, str(error)
        except (OSError, ValueError, LookupError, http.client.HTTPException) as error:
            return requested_at, None, None, repr(error)


def fetch_urls(
    urls: DataFrame,
    warehouse: Warehouse,
    table: str,
    client: Client = Client(),
    *,
    strict: bool = False,
    urls_per_save: int = 1_000_000,
) -> DataFrame:
    """Request each distinct ``url`` once, append the responses to ``table`` and return the table.

    The table has the columns of ``urls`` plus ``fetched_at, status, failed, body, error``; failed
    requests have a null body. Responses are written in batches of about ``urls_per_save``. URLs
    already in the table are skipped, so a restarted run resumes where it stopped. With ``strict``,
    raise after all writes if any request for ``urls`` failed or its response couldn't be decoded.
    """
    distinct_urls = urls.filter(F.col("url").isNotNull()).dropDuplicates(["url"])
    pending_urls = distinct_urls
    if warehouse.exists(table):
        pending_urls = distinct_urls.join(warehouse.read(table), "url", "left_anti")
    for batch_df in _split_into_batches(pending_urls, urls_per_save):
        responses = client.request(batch_df).select(
            *urls.columns,
            "fetched_at",
            "status",
            is_request_failed().alias("failed"),
            F.when(~is_request_failed(), F.col("body")).alias("body"),
            "error",
        )
        warehouse.append(table, responses)

    stored_df = warehouse.read(table)
    if strict:
        failed_df = stored_df.filter("failed OR error IS NOT NULL").join(
            distinct_urls, "url", "left_semi"
        )
        for row in failed_df.orderBy("url").take(1):
            raise RequestError(
                f"GET {row.url} failed: {row.error or f'status {row.status}'}"
            )
    return stored_df


def _split_into_batches(urls: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split URLs into independently readable batches of about ``batch_size`` rows."""
    num_batches = ceil(urls.count() / batch_size)
    if num_batches <= 1:
        yield urls
        return
    spark = urls.sparkSession
    staging_path = f"{scratch_folder(spark, 'urls')}/portions"
    batched_df = urls.withColumn(
        "portion", F.pmod(F.xxhash64("url"), F.lit(num_batches))
    )
    batched_df.repartition("portion").write.partitionBy("portion").parquet(staging_path)
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_path)
    for batch_id in range(num_batches):
        yield staged_df.filter(F.col("portion") == batch_id).drop("portion")

"""Tests for HTTP fetching, using plain functions as fake services. No test opens a connection."""

from __future__ import annotations

import gzip
import io
import json
import os
import time
import urllib.error
import urllib.request
import urllib.response
import uuid
from collections import Counter
from email import message_from_string
from pathlib import Path
from unittest import mock

import pytest

from feedmill.plans.config import parse_config
from feedmill.plans.refresh import Refresh
from feedmill.sources.fetches import summarize_fetches
from feedmill.sources.http import (
    Client,
    FeedError,
    Headers,
    RequestError,
    fetch_urls,
    http_get,
)
from feedmill.sources.landing import RESPONSE_LOG, StopCondition, Feed, land_feeds
from feedmill.storage.warehouse import Warehouse
from tests.awkward import day, make_df
from tests.compare import to_multiset


class FakeService:
    """Responds with ``handler(url, prior_calls)`` and records each request in its own file."""

    def __init__(self, tmp_path, handler, **limits):
        self._folder = folder = tmp_path / uuid.uuid4().hex
        folder.mkdir()

        def transport(url, timeout):
            prior_calls = sum(
                name.startswith(f"{url.encode().hex()}-") for name in os.listdir(folder)
            )
            start_time = time.time()
            try:
                return handler(url, prior_calls)
            finally:
                request_file = folder / f"{url.encode().hex()}-{uuid.uuid4().hex}"
                request_file.write_text(
                    json.dumps([url, timeout, start_time, time.time()])
                )

        self.client = Client(transport=transport, **{"max_connections": 8, **limits})

    def requests(self):
        return [
            json.loads(request_file.read_text())
            for request_file in self._folder.iterdir()
        ]

    def counts(self):
        return Counter(url for url, *_ in self.requests())


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_responses_are_stored_once_and_failures_reported(spark, warehouse, tmp_path):
    def handle_request(url, _):
        if url == "slow":
            raise TimeoutError("timed out")
        return {"ok": (200, " <p>\r\n"), "none": (204, None), "gone": (404, "sorry")}[
            url
        ]

    service = FakeService(tmp_path, handle_request, timeout=7)
    urls_df = make_urls_df(spark, "ok", "ok", "none", "gone", "slow", None)
    responses_df = fetch_urls(urls_df, warehouse, "answers", service.client)
    assert to_multiset(
        responses_df.select("url", "status", "failed", "body")
    ) == to_multiset(
        [
            ("ok", 200, False, " <p>\r\n"),
            ("none", 204, False, None),
            ("gone", 404, True, None),
            ("slow", None, True, None),
        ]
    )
    with pytest.raises(RequestError, match="GET gone failed: status 404"):
        fetch_urls(urls_df, warehouse, "answers", service.client, strict=True)
    fetch_urls(
        make_urls_df(spark, "ok"), warehouse, "answers", service.client, strict=True
    ).collect()
    assert set(service.counts().values()) == {1}
    assert {timeout for _, timeout, *_ in service.requests()} == {7}


def test_restart_skips_urls_with_stored_responses(spark, warehouse, tmp_path):
    class InterruptedWarehouse(Warehouse):
        def append(self, name, rows, notes=None):
            if self.exists(name):
                raise KeyboardInterrupt
            return super().append(name, rows, notes)

    service = FakeService(tmp_path, lambda url, _: (200, url))
    urls_df = make_urls_df(spark, *map(str, range(30)))
    with pytest.raises(KeyboardInterrupt):
        interrupted_warehouse = InterruptedWarehouse(spark, warehouse.root)
        fetch_urls(
            urls_df, interrupted_warehouse, "answers", service.client, urls_per_save=10
        )
    assert 0 < warehouse.read("answers").count() < 30
    assert fetch_urls(urls_df, warehouse, "answers", service.client).count() == 30
    assert service.counts() == Counter(map(str, range(30)))


def test_concurrent_requests_stay_within_max_connections(spark, warehouse, tmp_path):
    limits = {"max_connections": 5, "connections_per_task": 2}
    service = FakeService(tmp_path, lambda *_: time.sleep(0.05) or (200, ""), **limits)
    fetch_urls(
        make_urls_df(spark, *map(str, range(24))), warehouse, "answers", service.client
    )
    intervals = [(start, end) for *_, start, end in service.requests()]
    assert (
        2
        <= max(sum(a <= start < b for a, b in intervals) for start, _ in intervals)
        <= 5
    )


def test_http_get_decodes_success_and_error_responses(monkeypatch):
    headers = message_from_string("Content-Type: application/json; charset=latin-1")

    def urlopen(request, timeout):
        assert timeout == 3
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "", headers, io.BytesIO(b"no")
            )
        return urllib.response.addinfourl(
            io.BytesIO(b'"\xe9"'), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get("https://service.example/here", 3) == (200, '"é"')
    assert http_get("https://service.example/gone", 3) == (404, "no")
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get("file:///notes.txt", 3)


def make_fake_urlopen(content, header=""):
    """Return a fake ``urlopen`` that responds to every request with status 200 and ``content``."""

    def urlopen(request, timeout):
        urlopen.request = request
        stream = io.BytesIO(content) if isinstance(content, bytes) else content
        return urllib.response.addinfourl(stream, message_from_string(header), "", 200)

    return urlopen


def test_http_get_accepts_gzip_and_omits_custom_headers_on_redirect(monkeypatch):
    urlopen = make_fake_urlopen(gzip.compress(b"[]"), "Content-Encoding: gzip")
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get("https://service.example/a", 3, {"X-Key": "made up"}) == (200, "[]")
    assert urlopen.request.get_header("Accept-encoding") == "gzip"
    assert urlopen.request.unredirected_hdrs == {"X-key": "made up"}


def test_http_get_times_out_on_slow_streaming_response(monkeypatch):
    class SlowStream(io.BytesIO):
        def read1(self, _):
            time.sleep(0.01)
            return b" "

    monkeypatch.setattr(urllib.request, "urlopen", make_fake_urlopen(SlowStream()))
    with pytest.raises(TimeoutError):
        http_get("https://service.example/a", 0.2)


def test_undecodable_response_preserves_status_code(spark, warehouse):
    urlopen = make_fake_urlopen(b"[\xff]")

    def transport(url, timeout):
        with mock.patch("urllib.request.urlopen", urlopen):
            return http_get(url, timeout)

    urls_df = make_urls_df(spark, "https://service.example/a")
    client = Client(transport=transport)
    response = fetch_urls(urls_df, warehouse, "answers", client).first()
    assert (response.status, response.body) == (
        200,
        None,
    ) and "UnicodeDecodeError" in response.error
    with pytest.raises(RequestError, match="can't decode"):
        fetch_urls(urls_df, warehouse, "answers", client, strict=True)


def test_headers_are_resolved_at_runtime_and_never_stored(warehouse, monkeypatch):
    # These are dummy test credentials.
    expected = {"X-Key": "key s3cret", "Authorization": "Basic bWU6czNjcmV0"}
    client = Client(
        transport=lambda *_, headers: (200 if headers == expected else 401, "[{}]")
    )
    feed = {
        "url": "a",
        "headers": {"X-Key": "key ${FEED_KEY}"},
        "basic_auth": "me:${FEED_KEY}",
    }
    configs = [parse_config({"assets": {"a": {"type": "api_fetch", **feed}}}, "job")]
    with pytest.raises(FeedError, match="FEED_KEY"):
        Refresh(warehouse, configs, client=client).run()
    monkeypatch.setenv("FEED_KEY", "s3cret")
    assert Refresh(warehouse, configs, client=client).run().succeeded
    files = [path for path in Path(warehouse.root).rglob("*") if path.is_file()]
    assert not any(b"s3cret" in path.read_bytes() for path in files)
    with pytest.raises(FeedError, match="^header X must be printable ASCII$"):
        Headers((("X", "${FEED_KEY}\n"),)).resolve()


@pytest.mark.parametrize(("empty_pages", "landed"), [(3, (16, 13)), (4, (44, 37))])
def test_pagination_end_is_independent_of_batch_size(warehouse, empty_pages, landed):
    def transport(url, _):
        return 200, "[{}]" if int(url) <= 40 and int(url) not in (14, 15, 16) else "[]"

    stop_condition = StopCondition(empty_pages)
    feeds = [
        Feed(str(n), "{page}", expected_pages=n, end=stop_condition)
        for n in (1, 16, 20, 1000)
    ]
    log = land_feeds(
        warehouse, feeds, day(1), Client(transport=transport, max_connections=8)
    )
    counts_df = summarize_fetches(log).join(log.groupBy("endpoint").count(), "endpoint")
    assert counts_df.select("count", "num_records").collect() == [landed] * 4


def test_end_of_feed_is_marked_by_configured_status_or_page_not_failures(warehouse):
    def transport(url, _):
        return (
            404 if int(url) > 30 else 503 if int(url) in (14, 15, 16) else 200
        ), "[{}]"

    feeds = [
        Feed("to_404", "{page}", end=StopCondition(status=404)),
        Feed("counted", "{page}", expected_pages=1, end=StopCondition(last_page=3)),
        Feed("undeclared", "{page}", max_failed_pages=5),
    ]
    client = Client(transport=transport, max_connections=8)
    log = land_feeds(warehouse, feeds, day(1), client, max_attempts=1)
    counts_df = summarize_fetches(log).join(log.groupBy("endpoint").count(), "endpoint")
    assert to_multiset(
        counts_df.select("endpoint", "count", "num_records", "succeeded")
    ) == to_multiset(
        [
            ("to_404", 30, 27, False),
            ("counted", 3, 3, True),
            ("undeclared", 35, 27, False),
        ]
    )


def test_interrupted_fetch_resumes_without_refetching_pages(warehouse, tmp_path):
    service = FakeService(
        tmp_path, lambda url, _: (200, "[{}]") if int(url) <= 25 else (404, "")
    )
    feeds = [Feed("todos", "{page}", end=StopCondition(status=404))]
    with mock.patch.object(Warehouse, "append", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            land_feeds(warehouse, feeds, day(1), service.client, pages_per_save=10)
    assert len(service.requests()) == 10 and not warehouse.exists(RESPONSE_LOG)
    fetch = summarize_fetches(
        land_feeds(warehouse, feeds, day(1), service.client)
    ).first()
    assert (fetch.succeeded, fetch.num_records) == (True, 25)
    assert set(service.counts().values()) == {1}


def test_two_urls_cannot_share_an_endpoint_name(warehouse):
    def make_refresh(host, **refresh_kwargs):
        assets = {host: {"type": "api_fetch", "url": f"https://{host}.example/todos"}}
        client = Client(transport=lambda *_: (200, "[{}]"), max_connections=1)
        return Refresh(
            warehouse,
            [parse_config({"assets": assets}, host)],
            client=client,
            **refresh_kwargs,
        )

    assert make_refresh("a").run().succeeded
    for refresh_kwargs in ({}, {"responses": warehouse.read(RESPONSE_LOG)}):
        with pytest.raises(FeedError, match="stands for https://a.example/todos"):
            make_refresh("b", **refresh_kwargs).run()


def test_land_feeds_fetches_all_pages_and_retries_transient_failures(
    warehouse, tmp_path
):
    def handle_request(url, prior_calls):
        if url == "locked":
            return 401, "{}"
        page = int(url.removeprefix("todos/"))
        if page in (14, 15, 16) and not prior_calls:
            return [(503, ""), (429, ""), (200, '[{"id"')][page - 14]
        # The feed has 40 pages; page 32, the last of the second batch, is empty.
        return 200, json.dumps([{"id": page}] if page <= 40 and page != 32 else [])

    service = FakeService(tmp_path, handle_request)
    feeds = [Feed("todos", "todos/{page}"), Feed("users", "locked")]
    log = land_feeds(warehouse, feeds, day(1), service.client, retry_pause=0)
    fetches_df = summarize_fetches(log).select("endpoint", "succeeded", "num_records")
    assert to_multiset(fetches_df) == to_multiset(
        [("todos", True, 39), ("users", False, 0)]
    )
    retried = {url: count for url, count in service.counts().items() if count > 1}
    assert retried == {"todos/14": 2, "todos/15": 2, "todos/16": 2}


def test_same_day_refetch_replaces_all_previous_pages(warehouse, tmp_path):
    for num_pages in (20, 2):
        service = FakeService(
            tmp_path,
            lambda url, _, n=num_pages: (200, "[{}]" if int(url) <= n else "[]"),
        )
        log = land_feeds(warehouse, [Feed("todos", "{page}")], day(1), service.client)
        assert summarize_fetches(log).first().num_records == num_pages


def test_concurrent_jobs_both_append_to_response_log(spark, warehouse, tmp_path):
    client = FakeService(tmp_path, lambda *_: (200, "[{}]")).client

    class WriteConflictWarehouse(Warehouse):
        def publish(self, version, notes=None):
            if version.number == 1:
                land_feeds(warehouse, [Feed("albums", "albums")], day(1), client)
            return super().publish(version, notes)

    land_feeds(
        WriteConflictWarehouse(spark, warehouse.root),
        [Feed("todos", "todos")],
        day(1),
        client,
    )
    assert to_multiset(warehouse.read(RESPONSE_LOG).select("endpoint")) == to_multiset(
        [("albums",), ("todos",)]
    )


def test_feed_exceeding_max_pages_raises_and_is_not_logged(warehouse, tmp_path):
    service = FakeService(tmp_path, lambda *_: (200, "[{}]"))
    with pytest.raises(ValueError, match="has not ended"):
        land_feeds(
            warehouse, [Feed("todos", "{page}", max_pages=16)], day(1), service.client
        )
    assert not warehouse.exists(RESPONSE_LOG)


def test_refresh_without_response_log_fetches_only_selected_tables(warehouse, tmp_path):
    service = FakeService(
        tmp_path, lambda url, prior_calls: (200, json.dumps([{url[-1]: prior_calls}]))
    )
    assets = {
        "a": {"type": "api_fetch", "url": "https://service.example/a"},
        "b": {"type": "api_fetch", "url": "https://service.example/b"},
        "both": {"depends_on": ["a", "b"]},
    }
    configs = [parse_config({"assets": assets}, "live")]
    assert Refresh(warehouse, configs, client=service.client).run().succeeded
    assert (
        Refresh(warehouse, configs, ["a", "both"], client=service.client)
        .run()
        .succeeded
    )
    assert to_multiset(warehouse.read("both")) == to_multiset([(1, None), (None, 0)])
    assert sorted(service.counts().values()) == [1, 2]

"""Registry of streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.storage.warehouse import Warehouse
from feedmill.streaming import feeds, marts, monitors

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A job that updates ``table`` from streaming (``streamed``) and static (``stored``) inputs."""

    job: Callable[..., StreamingQuery]
    table: str
    streamed: tuple[str, ...]
    stored: tuple[str, ...] = ()

    def start(
        self,
        read_stream: Reader,
        read_static: Reader,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, using the given readers for streaming and static inputs."""
        inputs = [*map(read_stream, self.streamed), *map(read_static, self.stored)]
        return self.job(*inputs, warehouse, trigger_interval)


STREAMS = {
    "comments": StreamJob(feeds.stream_comments, feeds.COMMENTS, ("api_responses",)),
    "merged_feed": StreamJob(
        feeds.stream_merged_feed, feeds.MERGED_FEED, ("todos", "post_comments")
    ),
    "latest_todos": StreamJob(
        feeds.stream_latest_todos, feeds.LATEST_TODOS, ("todos",)
    ),
    "user_activity": StreamJob(
        marts.stream_user_activity_mart, marts.USER_ACTIVITY, ("todos", "post_comments")
    ),
    "enriched_albums": StreamJob(
        marts.stream_album_enrichment, marts.ENRICHED_ALBUMS, ("albums", "photos")
    ),
    "company_stats": StreamJob(
        marts.stream_company_stats,
        marts.COMPANY_STATS,
        ("posts",),
        stored=("app_users",),
    ),
    "revenue_alerts": StreamJob(
        monitors.stream_revenue_alert, monitors.REVENUE_ALERTS, ("revenue",)
    ),
    "null_spikes": StreamJob(
        monitors.stream_null_spike_monitor, monitors.NULL_SPIKES, ("post_comments",)
    ),
}

"""Registry of the operations that a config can use as a table's ``type``.

Each operation receives the ``depends_on`` tables as positional arguments and the table's ``args``
as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.marts import activity, albums, posts, users
from feedmill.operators.clean import clean_records
from feedmill.operators.flatten import flatten
from feedmill.operators.joins import enrich_with_child_stats, lookup_join
from feedmill.operators.latest import latest_per_key
from feedmill.operators.ordinal import with_ordinal
from feedmill.operators.sampling import sample_rows
from feedmill.quality import alerts

Operation = Callable[..., DataFrame]

OPERATIONS: dict[str, Operation] = {
    "clean_records": clean_records,
    "flatten": flatten,
    "latest_per_key": latest_per_key,
    "lookup_join": lookup_join,
    "enrich_with_child_stats": enrich_with_child_stats,
    "row_ordinal": with_ordinal,
    "sample_rows": sample_rows,
    "ratio_change_alert": alerts.ratio_change_alert,
    "revenue_restatements": alerts.revenue_restatements,
    "source_summary": activity.source_summary,
    "user_activity_mart": activity.user_activity_mart,
    "photo_totals": albums.photo_totals,
    "enrich_albums": albums.enrich_albums,
    "album_stats": albums.album_stats,
    "album_engagement_mart": albums.album_engagement_mart,
    "top_albums_per_owner": albums.top_albums_per_owner,
    "enrich_posts": posts.enrich_posts,
    "user_stats": posts.user_stats,
    "company_stats": posts.company_stats,
    "posts_analytics": posts.posts_analytics,
    "user_overview_mart": users.user_overview_mart,
    "duplicate_user_groups": users.duplicate_user_groups,
}

"""User marts: account cleaning, activity rollups and identity resolution."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import trim_to_null
from feedmill.functions.totals import sum_or_zero
from feedmill.marts.activity import (
    ACTIVITY_COUNTS,
    count_rows_per_user,
    user_activity_mart,
)
from feedmill.marts.albums import album_engagement_mart, photo_totals
from feedmill.operators.clean import clean_records
from feedmill.operators.components import connected_components
from feedmill.operators.joins import salted_join
from feedmill.operators.stack import union_tables

_USER_FIELDS = {
    "id": "id",
    "full_name": "name",
    "email": "email",
    "city": "address.city",
    "company": "company.name",
    "updated_at": "updated_at",
}


def clean_users(
    users: DataFrame, *columns: str, latest_by: Sequence[str] = ()
) -> DataFrame:
    """Select and clean ``id`` and the requested columns, dropping rows with a null id."""
    fields = {name: _USER_FIELDS[name] for name in ("id", *columns)}
    return clean_records(users, fields, "id", latest_by)


def current_users(users: DataFrame, *columns: str) -> DataFrame:
    """Return the latest cleaned record per id, breaking ties by the greatest ``columns``."""
    return clean_users(users, *columns, latest_by=["updated_at"])


def user_overview_mart(
    users: DataFrame,
    todos: DataFrame,
    comments: DataFrame,
    posts: DataFrame,
    albums: DataFrame,
    photos: DataFrame,
    revenue: DataFrame,
) -> DataFrame:
    """Return one row per user in ``users`` with name, company, activity counts and revenue.

    Each input is first aggregated to one row per user. The results are co-partitioned, so the
    joins need no additional shuffle and have no hot keys.
    """
    user_metrics = [
        user_activity_mart(todos, comments).select("user_id", *ACTIVITY_COUNTS),
        posts.groupBy("user_id").agg(F.count("*").alias("post_count")),
        album_engagement_mart(albums, photo_totals(photos)).select(
            "user_id", "album_count", F.col("total_photos").alias("photo_count")
        ),
        revenue.groupBy("user_id").agg(
            F.sum("amount").cast("double").alias("revenue_total")
        ),
    ]
    overview = current_users(users, "full_name", "company").withColumnRenamed(
        "id", "user_id"
    )
    for metrics in user_metrics:
        overview = overview.join(metrics, "user_id", "left")
    return overview.fillna(
        0, [name for table in user_metrics for name in table.columns[1:]]
    )


def rollup_company_activity(
    users: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Roll up row and active user counts by company and source, by company, and overall.

    Each user belongs to one company, so after aggregating to one row per user, distinct counts
    are additive at every level. Unknown and null users are grouped under the null company.
    """
    events = union_tables(
        {name: table.select("user_id") for name, table in sources.items()}, "source"
    )
    user_counts = events.groupBy("user_id").agg(
        F.array(*(F.count_if(F.col("source") == name) for name in sources)).alias(
            "by_source"
        ),
        F.count("*").alias("in_all"),
    )
    companies = current_users(users, "company").withColumnRenamed("id", "user_id")
    null_string = F.lit(None).cast("string")

    def build_entry(
        level: str, company: Column, source: Column, row_count: Column
    ) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            company.alias("company"),
            source.alias("source"),
            row_count.alias("rows"),
        )

    company = F.col("company")
    total_rows = F.col("in_all")
    entries = F.array(
        *(
            build_entry("source", company, F.lit(s), F.col("by_source")[i])
            for i, s in enumerate(sources)
        ),
        build_entry("company", company, null_string, total_rows),
        build_entry("all", null_string, null_string, total_rows),
    )
    exploded = user_counts.join(companies, "user_id", "left").select(
        "user_id", F.inline(entries)
    )
    grand_total = users.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit(0).alias("rows")
    )
    return (
        union_tables([exploded.filter(F.col("rows") > 0), grand_total])
        .groupBy("level", "company", "source")
        .agg(
            F.sum("rows").alias("num_records"), F.count("user_id").alias("active_users")
        )
    )


def duplicate_user_groups(users: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or phone numbers.

    Returns each ``id`` with its ``group_id`` (the minimum id in the group) and ``group_size``.
    Accounts are linked to the minimum id with the same contact rather than pairwise, so a widely
    shared phone number adds only one edge per account.
    """
    accounts = users.filter(F.col("id").isNotNull())
    email = F.translate(
        trim_to_null("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    phone = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    contact_keys = F.array(
        F.concat(F.lit("mailto:"), email), F.concat(F.lit("tel:"), phone)
    )
    contacts = accounts.select("id", F.explode(contact_keys).alias("contact")).dropna()

    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges = salted_join(contacts, shared_contacts, "contact", "contact").select(
        "id", "first_id"
    )
    components = connected_components(edges).toDF("id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_members = salted_join(
        components, group_sizes, "group_id", "group_id"
    ).unionByName(group_sizes.withColumn("id", F.col("group_id")))
    return (
        accounts.select("id")
        .distinct()
        .join(group_members, "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def person_activity_mart(
    users: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return account and per-source row counts for each person (a group of linked accounts)."""
    account_groups = duplicate_user_groups(users).withColumnRenamed("id", "user_id")
    return (
        account_groups.join(count_rows_per_user(sources), "user_id", "left")
        .groupBy(F.col("group_id").alias("person_id"))
        .agg(
            F.count("*").alias("account_count"),
            *(sum_or_zero(name).alias(name) for name in sources),
        )
    )

"""Joins that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import column
from feedmill.functions.totals import or_zero
from feedmill.operators.stack import common_type

# Keys with fewer rows than this fit in one task and aren't worth salting; "off" disables salting.
HOT_KEY_ROWS_SETTING = "spark.feedmill.hotKeyMinRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000

_KEY = "_join_key"
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join on a single key, salting the hot keys of ``left``, and drop ``right_on``.

    ``how`` is inner, left, left_semi or left_anti. Null keys never match.

    Salting is skipped if Spark plans a broadcast join. For larger joins, Spark's own skew handling
    doesn't apply next to an aggregation, which is where most of these joins are used, so ``left``
    is eagerly sampled for hot keys. Its hot-key rows are salted by partition ID, and the matching
    rows of ``right`` are replicated for every salt value. The sample only affects partitioning;
    the result is the same as an unsalted join.

    ``keys_like`` is a cheaper DataFrame to sample, in which ``left_on`` is at least as skewed.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join can't be {how!r}")
    key_type = common_type(
        [left.schema[left_on].dataType, right.schema[right_on].dataType]
    )
    left_key = column(left_on).cast(key_type)
    right_key = F.col(_KEY)
    right = right.withColumn(_KEY, column(right_on).cast(key_type)).drop(right_on)

    unsalted_df = left.join(right, left_key == right_key, how)
    keys_df = left if keys_like is None else keys_like
    if _is_broadcast_join(unsalted_df) or not (
        hot_hashes := _find_hot_key_hashes(keys_df, left_key)
    ):
        return unsalted_df.drop(_KEY)

    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Unlike a random salt, the partition ID is deterministic across task retries.
    salt = F.when(
        F.xxhash64(left_key).isin(hot_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    salts = F.sequence(
        F.lit(0),
        F.when(F.xxhash64(right_key).isin(hot_hashes), num_salts - 1).otherwise(0),
    )
    salted_right = right.filter(right_key.isNotNull()).withColumn(
        _RIGHT_SALT, F.explode(salts)
    )
    join_condition = (left_key == right_key) & (F.col(_LEFT_SALT) == F.col(_RIGHT_SALT))
    joined_df = left.withColumn(_LEFT_SALT, salt).join(
        salted_right, join_condition, how
    )
    return joined_df.drop(_KEY, _LEFT_SALT, _RIGHT_SALT)


def _is_broadcast_join(joined_df: DataFrame) -> bool:
    return joined_df._jdf.queryExecution().sparkPlan().nodeName() == "BroadcastHashJoin"


def _find_hot_key_hashes(df: DataFrame, key: Column) -> list[int]:
    """Return the hashes of the hottest keys, including null.

    Any key cut off by ``_MAX_HOT_KEYS`` holds under 0.1% of the rows.
    """
    min_rows = df.sparkSession.conf.get(
        HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)
    )
    if min_rows == "off":
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / int(min_rows))
    counts_df = (
        df.select(F.xxhash64(key).alias("hash"))
        .sample(fraction, 0)
        .groupBy("hash")
        .count()
    )
    hot_df = counts_df.filter(F.col("count") >= fraction * int(min_rows)).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_df.take(_MAX_HOT_KEYS)]


def probe_join(changes_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``changes_df`` with a large ``target_df``; ``key`` must be unique in both.

    Spark can't broadcast the left side of a left join and would shuffle all of ``target_df``.
    Filtering it with a semi join first lets Spark broadcast the changed keys if there are few, and
    adds no extra shuffle of the target otherwise. ``changes_df`` is read twice and should be
    materialized.
    """
    return changes_df.join(
        target_df.join(changes_df.select(key), key, "left_semi"), key, "left"
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    left_on: str,
    right_on: str,
    keep_unmatched: bool = False,
    suffix: str = "_right",
) -> DataFrame:
    """Enrich facts with dimension columns, returning one row per matching dimension row.

    Dimension columns with conflicting names get ``suffix``. Unmatched facts are dropped unless
    ``keep_unmatched`` is set.
    """
    fact_cols = {name.lower() for name in facts.columns}
    conflicting_cols = [
        c for c in dimension.columns if c != right_on and c.lower() in fact_cols
    ]
    dimension = dimension.withColumnsRenamed(
        {name: name + suffix for name in conflicting_cols}
    )
    return salted_join(
        facts, dimension, left_on, right_on, "left" if keep_unmatched else "inner"
    )


def enrich_with_child_stats(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    totals: Mapping[str, Column | str],
    others: Mapping[str, Column | str] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the child rows and join the results to each parent row.

    For a parent with no children or only null values, ``totals`` are 0 and ``others`` are null.
    Aggregates are columns or SQL expressions. Children are aggregated before the join, so a parent
    with many children causes no skew. See ``salted_join`` for ``keys_like``.
    """
    agg_exprs = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in {**totals, **(others or {})}.items()
    ]
    stats_df = children.groupBy(column(child_key)).agg(*agg_exprs)
    enriched_df = salted_join(
        parents, stats_df, parent_key, child_key, "left", keys_like
    )
    return enriched_df.withColumns({name: or_zero(column(name)) for name in totals})

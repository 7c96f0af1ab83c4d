"""Tests for the ML jobs, evaluated on held-out data."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from feedmill.models.completion import score_todos, train_completion_model
from feedmill.models.revenue_range import revenue_expected_range
from feedmill.models.segments import user_segments
from feedmill.queries import estimates
from feedmill.sources.tables import load_table
from feedmill.storage.warehouse import Warehouse
from tests.awkward import day, make_df
from tests.compare import to_multiset, sql_rows

TODOS_SCHEMA = "user_id bigint, title string, completed boolean"
TODOS_TO_SCORE_SQL = """SELECT id, user_id, title, completed FROM todos
    WHERE (completed IS NOT NULL AND updated_at < '2024-06-01') IS NOT TRUE"""


def test_completion_model_meets_min_auc_on_held_out_todos(spark, sample):
    scored = estimates.todo_completion_model(spark, sample).collect()
    assert to_multiset([row[:4] for row in scored]) == to_multiset(
        sql_rows(sample, TODOS_TO_SCORE_SQL)
    )
    pos_scores, neg_scores = (
        [r.probability for r in scored if r.completed is x] for x in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.72


def test_completion_scores_depend_only_on_title_and_user_id(spark, awkward):
    scored = estimates.todo_completion_model(spark, awkward).collect()
    assert to_multiset([row[:4] for row in scored]) == to_multiset(
        sql_rows(awkward, TODOS_TO_SCORE_SQL)
    )
    assert all(0 <= row.probability <= 1 for row in scored)
    feature_pairs = {(row.title, row.user_id) for row in scored}
    assert len({(row.title, row.user_id, row.probability) for row in scored}) == len(
        feature_pairs
    )


def test_scoring_loads_persisted_model(spark, warehouse):
    train_rows = [
        (1, "Pay rent", True),
        (2, "learn harp", False),
        (1, "", True),
        (2, "", False),
    ] * 30
    train_completion_model(make_df(spark, TODOS_SCHEMA, train_rows), warehouse)
    new_rows = [
        (9, "PAY!", None),
        (1, None, None),
        (None, "unseen", None),
        (2, None, None),
    ]
    scored = score_todos(
        make_df(spark, TODOS_SCHEMA, new_rows), Warehouse(spark, warehouse.root)
    ).collect()
    score_by_user = {row.user_id: row.probability for row in scored}
    assert (
        min(score_by_user[9], score_by_user[1]) > score_by_user[None] > score_by_user[2]
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([None], 0.5, 0.5), ([True] * 3, 0.6, 1), ([False] * 3, 0, 0.4)],
)
def test_completion_model_handles_unlabeled_or_single_class_data(
    spark, warehouse, labels, low, high
):
    todos_df = make_df(spark, TODOS_SCHEMA, [(1, "task", label) for label in labels])
    train_completion_model(todos_df, warehouse)
    assert low <= score_todos(todos_df, warehouse).first().probability <= high


def test_user_segments_converge_to_compact_clusters(spark, sample):
    users = estimates.user_segments(spark, sample).collect()
    tables = ("todos", "post_comments", "posts", "albums")
    events_sql = " UNION ALL ".join(
        f"SELECT user_id, '{t}' AS source FROM {t}" for t in tables
    )
    counts_sql = ", ".join(f"count(*) FILTER (source = '{t}')" for t in tables)
    expected_sql = f"SELECT user_id, {counts_sql} FROM ({events_sql}) WHERE user_id IS NOT NULL GROUP BY 1"
    assert to_multiset([row[:5] for row in users]) == to_multiset(
        sql_rows(sample, expected_sql)
    )

    features = np.log1p([row[1:5] for row in users])
    segments = np.array([r.segment for r in users])
    assert set(segments) == set(range(5))
    assert len({row[1:] for row in users}) == len({row[1:5] for row in users})
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * total_sum_of_squares


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    rows = [
        (user_id,)
        for user_id in range(2 * distinct_points)
        for _ in range(user_id // 2 + 1)
    ]
    users = user_segments({"rows": make_df(spark, "user_id bigint", rows)}).collect()
    assert {row.segment for row in users} == set(range(min(5, distinct_points)))


def test_revenue_range_is_narrow_and_covers_most_held_out_days(spark, large_sample):
    predictions = sorted(
        estimates.revenue_expected_range(spark, large_sample).collect()
    )
    totals = sql_rows(
        large_sample,
        """SELECT period, sum(amount)::DOUBLE FROM revenue
        WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    assert [row[:2] for row in predictions] == totals[-28:]
    train_totals = np.array([total for _, total in totals[:-28]])
    total, expected, low, high, plausible = np.array([row[1:] for row in predictions]).T
    assert np.all((low <= expected) & (expected <= high))
    assert (
        np.array_equal(plausible, (low <= total) & (total <= high))
        and plausible.sum() >= 18
    )
    assert (high - low).mean() <= 5 * train_totals.std()
    assert abs(total - expected).mean() <= 0.7 * abs(total - train_totals.mean()).mean()


def test_revenue_range_fits_trend_and_seasonality_despite_outliers_without_leakage(
    spark,
):
    def baseline_revenue(period):
        return 1000 + 10 * (period - day(1)).days - 300 * (period.weekday() >= 5)

    periods = [day(1) + timedelta(n) for n in range(140)]
    rows = [
        (p, Decimal(baseline_revenue(p) + n % 3 + 2000 * (n in (50, 130))))
        for n, p in enumerate(periods)
    ]
    revenue_df = make_df(spark, "period date, amount decimal(18,2)", rows)
    predictions = sorted(revenue_expected_range(revenue_df).collect())
    assert all(
        abs(row.expected - baseline_revenue(row.period)) < 5 for row in predictions
    )
    assert [row.period for row in predictions if not row.plausible] == [periods[130]]

    doubled_holdout_df = revenue_df.union(
        revenue_df.filter(F.col("period") >= periods[-28])
    )
    refit_values = [
        row.expected
        for row in sorted(revenue_expected_range(doubled_holdout_df).collect())
    ]
    assert refit_values == pytest.approx([row.expected for row in predictions])
    assert revenue_expected_range(
        revenue_df.filter(F.col("period") < periods[55])
    ).isEmpty()
    assert (
        revenue_expected_range(revenue_df.filter(F.col("period") < periods[56])).count()
        == 28
    )


def test_logistic_regression_converges_before_max_iter(
    spark, warehouse, large_sample, monkeypatch
):
    original_fit = LogisticRegression.fit
    fit_calls = []

    def recording_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        fit_calls.append((model.summary.totalIterations, estimator.getMaxIter()))
        return model

    monkeypatch.setattr(LogisticRegression, "fit", recording_fit)
    train_completion_model(load_table(spark, large_sample, "todos"), warehouse)
    ((iterations, max_iter),) = fit_calls
    assert iterations < max_iter

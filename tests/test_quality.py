from __future__ import annotations

from decimal import Decimal

from feedmill.quality.alerts import ratio_change_alert
from feedmill.quality.checks import (
    ColumnsCheck,
    NullSpikeCheck,
    RowCountCheck,
    TotalCheck,
    run_checks,
)
from feedmill.quality.exports import check_exports
from feedmill.quality.feeds import check_null_spike
from feedmill.quality.keys import reconcile_totals
from feedmill.quality.report import summarize
from feedmill.storage.exports import export_csv
from tests.awkward import day, make_df, make_response, make_response_log
from tests.compare import to_multiset


def test_ratio_change_at_threshold_does_not_alert(spark):
    totals = ["1.40", "1.47", "1.55", "0", "0", "-7", "-7.35"]
    rows = [(day(2 * n), Decimal(total)) for n, total in enumerate(totals)]
    alerts = ratio_change_alert(
        make_df(spark, "period date, amount decimal(18,2)", rows)
    )
    alerts = alerts.orderBy("period").collect()
    assert [row.alert for row in alerts] == [
        False,
        False,
        True,
        True,
        False,
        True,
        False,
    ]
    assert [row.ratio_change for row in alerts][3:6] == [-1.0, None, None]


def test_null_rate_increase_at_threshold_passes(spark):
    def make_batch(day_no, null_count, size=10):
        return make_response(
            [{"id": None}] * null_count + [{"id": 1}] * (size - null_count), on=day_no
        )

    log = make_response_log(
        spark,
        make_batch(1, 3),
        make_batch(2, 0, size=0),
        make_batch(3, 4),
        make_batch(4, 51, size=100),
    )
    results = check_null_spike(log, {"todos": ["id"]}).orderBy("run_date").collect()
    assert [(row.null_rate, row.baseline_rate, row.passed) for row in results] == [
        (0.3, 0.0, False),
        (None, 0.3, False),
        (0.4, 0.3, True),
        (0.51, 0.4, False),
    ]


def test_reconcile_totals_tolerance_is_inclusive(spark):
    mart_totals = {"a": 96, "b": 97, "c": 103, "d": 104}
    mart_df = make_df(spark, "a int, b int, c int, d int", [mart_totals])
    sources = dict.fromkeys(mart_totals, spark.range(100))
    report_df = reconcile_totals(
        sources, [(mart_df, {name: name for name in mart_totals})]
    )
    expected = [("a", False), ("b", True), ("c", True), ("d", False)]
    assert to_multiset(report_df.select("subject", "passed")) == to_multiset(expected)


def test_run_checks_reports_each_result_and_continues_after_failures(spark):
    tables = {
        "now": make_df(
            spark, "v decimal(3,1)", [(None,)] * 4 + [(Decimal("0.1"),)] * 6
        ),
        "before": make_df(spark, "v int", [(None,)] * 3 + [(1,)] * 7),
        "empty": make_df(spark, "v int", []),
    }
    expected = {
        RowCountCheck("now", min_rows=10): (10, True),
        RowCountCheck("empty"): (0, False),
        RowCountCheck("missing"): (None, False),
        ColumnsCheck("now", ("v",)): (0, True),
        ColumnsCheck("now", ("v", "V", "w")): (2, False),
        NullSpikeCheck("now", "v", baseline="before"): (0.1, True),
        NullSpikeCheck("now", "v"): (0.4, False),
        NullSpikeCheck("now", "v", baseline="empty"): (None, False),
        NullSpikeCheck("now", "w"): (None, False),
        TotalCheck("now", "v", low=0.6, high=0.6): (0.6, True),
        TotalCheck("now", "v", low=1, high=2): (0.6, False),
        TotalCheck("empty", "v", low=0, high=0): (None, False),
    }
    results = run_checks(spark, list(expected), lambda name: tables[name])
    assert [(result.observed, result.passed) for result in results] == list(
        expected.values()
    )
    summary = summarize(results)
    assert "FAILED: 8 of 12 checks" in summary
    assert (
        "**Failed**: empty: the number of rows should be at least 1, but it is 0."
        in summary
    )


def test_stale_export_fails_even_when_row_count_matches(spark, tmp_path):
    def make_table(*rows):
        return make_df(spark, "id int, text string", rows)

    tables = {
        "reordered": make_table((2, ""), (1, "a"), (1, "a")),
        "other_copies": make_table((1, "a"), (2, ""), (2, "")),
        "edited": make_table((1, "a"), (1, "a "), (2, "")),
        "emptied": make_table(),
    }
    for name in tables:
        export_csv(make_table((1, "a"), (1, "a"), (2, "")), str(tmp_path), name)
    assert to_multiset(
        check_exports(tables, str(tmp_path)).drop("reason")
    ) == to_multiset(
        [
            ("reordered", 3, 3, True),
            ("other_copies", 3, 3, False),
            ("edited", 3, 3, False),
            ("emptied", 0, 3, False),
        ]
    )


def test_corrupt_or_missing_export_fails_with_reason_without_affecting_others(
    spark, tmp_path
):
    tables = dict.fromkeys(
        ["sound", "cut", "gone"], make_df(spark, "n int, s string", [(1, "a")])
    )
    export_csv(tables["sound"], str(tmp_path), "sound")
    # Simulate a truncated export.
    (tmp_path / "cut.csv").write_text("n,s\n1\n")
    truncated, missing, valid = sorted(check_exports(tables, str(tmp_path)).collect())
    assert truncated[:4] == ("cut", 1, None, False) and truncated.reason.startswith(
        "unreadable: "
    )
    assert (missing, valid) == (
        ("gone", 1, None, False, "missing"),
        ("sound", 1, 1, True, None),
    )

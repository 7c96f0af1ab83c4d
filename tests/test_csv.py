"""Tests for CSV export and import. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.sources.csv_files import read_csv
from feedmill.storage.exports import export_csv, replaced_exports
from feedmill.storage.files import HadoopFileSystem
from tests.awkward import MAX_BIGINT, EDGE_CASE_STRINGS, make_df
from tests.compare import to_multiset


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_special_characters_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    special_chars = ' ",\\\n\r\t#\x00\ufeff\u2028\x85a'
    rows = [
        ("".join(chars),) * 2
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    df = make_df(spark, "a string, b string", rows)
    path = export_csv(df, str(tmp_path), "texts", single_file=True)
    assert to_multiset(read_csv_rows(path)) == to_multiset([("a", "b"), *rows])
    empty_as_null = [(a or None, b or None) for a, b in rows]
    assert to_multiset(read_csv(spark, path, df.schema)) == to_multiset(empty_as_null)


def test_all_data_types_round_trip(spark, tmp_path):
    schema = (
        "n bigint, x double, d decimal(18,2), b boolean, `on` date, at timestamp_ntz, raw binary, "
        "tags array<string>, s struct<at: timestamp_ntz, n: int>, `odd, name.` string"
    )
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    values = (
        MAX_BIGINT,
        1e-300,
        Decimal("0.10"),
        True,
        date(1500, 1, 1),
        timestamp,
        b"\x00\xff",
        EDGE_CASE_STRINGS,
    )
    rows = [
        (*values, {"at": timestamp, "n": None}, "x"),
        (None,) * 10,
        (*[None] * 7, [], None, None),
    ]
    df = make_df(spark, schema, rows).withColumn("zoned", F.col("at").cast("timestamp"))
    assert to_multiset(
        read_csv(spark, export_csv(df, str(tmp_path), "all"), df.schema)
    ) == to_multiset(df)


def test_preserves_single_column_null_row(spark, tmp_path):
    df = make_df(spark, "a string", [(None,), (" ",), ("x",)])
    assert to_multiset(
        read_csv(spark, export_csv(df, str(tmp_path), "one"), "a string")
    ) == to_multiset(df)


def test_export_replaces_previous_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    export_csv(spark.range(9), output_dir, "ids")
    path = export_csv(spark.range(2), output_dir, "ids", single_file=True)
    with pytest.raises(Exception, match="broken on purpose"):
        failing_col = F.when(
            F.col("id") == 3, F.raise_error("broken on purpose")
        ).otherwise(1)
        export_csv(spark.range(4).select(failing_col.alias("id")), output_dir, "ids")
    assert Path(path) == tmp_path / "ids.csv"
    assert read_csv_rows(path) == [["id"], ["0"], ["1"]]
    (replaced_path,) = replaced_exports(HadoopFileSystem(spark, output_dir), output_dir)
    assert read_csv(spark, replaced_path, "id bigint").count() == 9


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_pandas_style_csv_losslessly(spark, tmp_path, line_end):
    path = tmp_path / "old.csv"
    lines = [
        "id,done,note",
        f'{MAX_BIGINT}.0,True,"a\r\nb\nc"',
        "-3,False,1.0",
        ",,",
        "",
    ]
    path.write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(path), "id bigint, done boolean, note string", line_end)
    assert to_multiset(df) == to_multiset(
        [(MAX_BIGINT, True, "a\r\nb\nc"), (-3, False, "1.0"), (None, None, None)]
    )


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("bigint", "1.5"),
        ("bigint", str(MAX_BIGINT + 1)),
        ("bigint", ".0"),
        ("boolean", "1"),
        ("decimal(4,2)", "1.234"),
        ("timestamp_ntz", "2024-02-30 00:00:00"),
    ],
)
def test_rejects_invalid_value_for_column_type(spark, tmp_path, kind, text):
    (tmp_path / "bad.csv").write_text(f"v\n{text}\n")
    with pytest.raises(Exception, match="column v: not a valid"):
        read_csv(spark, str(tmp_path), f"v {kind}").collect()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("b,a\n1,2\n", "header does not conform"),
        ("a,b,c\n1,2,3\n", "Number of column in CSV header"),
        ("a,b\n1\n", "MALFORMED"),
        ("a,b\n1,2,3\n", "MALFORMED"),
    ],
)
def test_rejects_mismatched_header_or_malformed_row(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "a int, b int").collect()

from __future__ import annotations

from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.types import DataType

from feedmill.operators.stack import common_type, empty_table, union_tables
from feedmill.session import case_sensitive
from tests.awkward import MAX_BIGINT, make_df
from tests.compare import to_multiset


def test_union_orders_columns_by_first_appearance_and_keeps_duplicates(spark):
    left_df = make_df(spark, "z int, `a.b` string", [(1, "x"), (1, "x")])
    right_df = make_df(spark, "m boolean, z int", [(True, 1), (None, None)])
    union_df = union_tables({"a": left_df, "b": right_df}, "source")
    assert (
        union_df.schema.simpleString()
        == "struct<z:int,a.b:string,m:boolean,source:string>"
    )
    assert to_multiset(union_df) == to_multiset(
        [
            (1, "x", None, "a"),
            (1, "x", None, "a"),
            (1, None, True, "b"),
            (None, None, None, "b"),
        ]
    )


def test_conflicting_types_are_cast_to_string_losslessly(spark):
    inputs = [("bigint", MAX_BIGINT), ("double", 0.5), ("string", "007")]
    inputs += [("boolean", True), ("array<int>", [1])]
    union_df = union_tables(
        [make_df(spark, f"v {dtype}", [(value,), (None,)]) for dtype, value in inputs]
    )
    expected = [str(MAX_BIGINT), "0.5", "007", "true", "[1]", *[None] * 5]
    assert to_multiset(union_df) == to_multiset([(text,) for text in expected])


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (["tinyint", "bigint", "int"], "bigint"),
        (["int", "float"], "double"),
        (["decimal(4,3)", "int"], "decimal(13,3)"),
        (["decimal(38,0)", "decimal(2,1)"], "string"),
        (["void", "date"], "date"),
        (["date", "timestamp_ntz"], "string"),
        (["array<int>", "array<string>"], "array<string>"),
        (["map<string,int>", "map<string,double>"], "map<string,double>"),
        (["struct<a:int>", "array<int>"], "string"),
    ],
)
def test_common_type_is_order_independent(types, expected):
    for permutation in permutations(map(DataType.fromDDL, types)):
        assert common_type(permutation).simpleString() == expected


def test_structs_merge_by_field_name_at_any_depth(spark):
    left_df = make_df(
        spark,
        "s struct<x: int, l: array<struct<p: int>>>, m map<string, struct<p: int>>",
        [({"x": 1, "l": [{"p": 1}, None]}, None), (None, None)],
    )
    right_df = make_df(
        spark,
        "s struct<l: array<struct<q: string, p: string>>, x: decimal(3,1)>",
        [({"l": [{"q": "q", "p": "01"}], "x": Decimal("1.5")},)],
    )
    assert to_multiset(union_tables([left_df, right_df]).select("s")) == to_multiset(
        [((1, [("1", None), None]),), (None,), ((Decimal("1.5"), [("01", "q")]),)]
    )


@pytest.mark.parametrize(
    "schemas", [("id int", "ID int"), ("s struct<id: int>", "s struct<ID: int>")]
)
def test_names_that_differ_only_in_case_are_never_merged(spark, schemas):
    inputs = [make_df(spark, schema, []) for schema in schemas]
    with pytest.raises(ValueError, match="'id' and 'ID'"):
        union_tables(inputs)
    with case_sensitive(spark):
        assert "id:int,ID:int" in union_tables(inputs).schema.simpleString()


def test_union_of_single_input_or_with_empty_tables_is_noop(spark):
    df = make_df(spark, "a int", [(1,), (1,), (None,)])
    assert union_tables([df]) is df
    assert to_multiset(
        union_tables([empty_table(spark), df, empty_table(spark)])
    ) == to_multiset(df)


def test_rejects_source_column_name_collision(spark):
    with pytest.raises(ValueError, match="already has a column"):
        union_tables([spark.range(1)], source_column="id")


def test_exact_integers_option_preserves_values_widened_to_double(spark):
    large_int = 2**53 + 1
    inputs = [
        make_df(spark, "n bigint", [(large_int,)]),
        make_df(spark, "n double", [(0.5,)]),
    ]
    assert union_tables(inputs, exact_integers=["n"]).collect() == [
        (float(large_int), large_int),
        (0.5, None),
    ]
    assert union_tables(inputs).columns == ["n"]

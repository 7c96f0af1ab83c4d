from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedmill.functions.fingerprint import row_fingerprint
from feedmill.operators.clean import clean_records
from feedmill.operators.components import connected_components
from feedmill.operators.joins import lookup_join, salted_join
from feedmill.operators.metadata import markdown_preview
from feedmill.operators.ordinal import with_ordinal
from feedmill.operators.sampling import sample_rows
from feedmill.operators.sql import run_sql
from tests.awkward import MAX_BIGINT, make_df
from tests.compare import to_multiset


def make_skewed_df(spark, num_rows=3000):
    """Build a skewed DataFrame: a third of the keys are 7, a third null, and the rest uniform."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(num_rows, numPartitions=6).select(key.alias("key"))


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = make_skewed_df(spark)
    right = make_df(
        spark, "id int, tag string", [(7, "a"), (7, "b"), (1, "c"), (None, "d")]
    )
    expected_df = left.join(right, left.key == right.id, how).drop("id")
    assert to_multiset(salted_join(left, right, "key", "id", how)) == to_multiset(
        expected_df
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_hot_and_null_keys(spark):
    left = make_skewed_df(spark)
    right = spark.range(500).withColumn("tag", F.col("id"))
    avg_partition_size = 3000 / 6
    assert (
        max_partition_size(left.join(right, left.key == right.id, "left"))
        > 2 * avg_partition_size
    )
    # A hot key's salt buckets are hash-partitioned, so several may land in the same partition.
    assert (
        max_partition_size(salted_join(left, right, "key", "id", "left"))
        < 1.5 * avg_partition_size
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_samples_keys_only_for_shuffle_joins(spark, plans_run, how):
    left = make_skewed_df(spark)
    right = spark.range(500).withColumn("tag", F.col("id"))
    salted_join(left, right, "key", "id", how)
    assert plans_run == []
    salted_join(left, right.hint("merge"), "key", "id", how)
    assert "Sample" in str(plans_run)


def test_lookup_join_renames_conflicting_columns_and_can_keep_unmatched_facts(spark):
    facts_df = make_df(
        spark, "id int, owner int, name string", [(1, 7, "post"), (2, None, "lost")]
    )
    owners_df = make_df(spark, "id int, name string", [(7, "Ann"), (None, "nobody")])
    joined_df = lookup_join(facts_df, owners_df, "owner", "id", keep_unmatched=True)
    assert joined_df.columns == ["id", "owner", "name", "name_right"]
    assert to_multiset(joined_df) == to_multiset(
        [(1, 7, "post", "Ann"), (2, None, "lost", None)]
    )
    assert lookup_join(facts_df, owners_df, "owner", "id").count() == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ordinals_are_contiguous_and_duplicate_keys_span_partitions(spark):
    numbered_df = with_ordinal(make_skewed_df(spark), ["key"])
    ordinals, keys = zip(*sorted(numbered_df.collect()))
    assert list(ordinals) == list(range(3000))
    assert list(keys) == sorted(keys, key=lambda key: (key is None, key))
    assert Counter(keys) == Counter(row.key for row in make_skewed_df(spark).collect())
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        < 1000
    )


def test_clean_records_is_idempotent(spark):
    raw_df = make_df(
        spark, "id string, name string", [(" 1", " \tA  b "), ("2", " "), (" ", "x")]
    )
    fields = {"id": "id", "name": "name"}
    cleaned_df = clean_records(raw_df, fields, "id")
    assert to_multiset(cleaned_df) == to_multiset([("1", "\tA  b"), ("2", None)])
    assert to_multiset(clean_records(cleaned_df, fields, "id")) == to_multiset(
        cleaned_df
    )


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = spark.sql(
        """SELECT * FROM VALUES
        (1, NULL, NULL, NULL, NULL), (NULL, 1, NULL, NULL, NULL), (NULL, NULL, NULL, NULL, NULL),
        (NULL, NULL, array(), NULL, NULL), (NULL, NULL, array(NULL), NULL, NULL),
        (NULL, NULL, array('', NULL), NULL, NULL), (NULL, NULL, array(NULL, ''), NULL, NULL),
        (NULL, NULL, NULL, named_struct('x', NULL), NULL), (NULL, NULL, NULL, NULL, map('k', NULL)),
        (NULL, NULL, NULL, named_struct('x', 1), NULL), (NULL, NULL, NULL, NULL, map('k', 1))"""
    )
    assert (
        len(to_multiset(df.union(df).select(row_fingerprint(df.schema)))) == df.count()
    )


def test_markdown_preview_handles_special_characters_and_nulls(spark):
    rows = [
        (None, "last", None),
        (2, "a|b\r\nc", [1]),
        *[(9, "x", [])] * 3,
        (1, None, None),
    ]
    assert markdown_preview(
        make_df(spark, "n int, t string, l array<int>", rows), ["n"], 3
    ) == (
        "|  | n | t | l |\n"
        "| ---: | --- | --- | --- |\n"
        "| 0 | 1 |  |  |\n"
        "| 1 | 2 | a\\|b<br>c | [1] |\n"
        "| 2 | 9 | x | [] |"
    )


def test_run_sql_reads_inputs_and_preserves_existing_temp_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    query = "WITH big AS (SELECT * FROM numbers WHERE id > :low) SELECT count(*) FROM big; -- end\n"
    assert (
        run_sql(spark, query, {"numbers": spark.range(9)}, {"low": 3}).first()[0] == 5
    )
    assert [table.name for table in spark.catalog.listTables()] == ["numbers"]
    assert spark.table("numbers").count() == 1
    spark.catalog.dropTempView("numbers")


@pytest.mark.parametrize(
    "attack", ["x' OR '1' = '1", "x\\' OR 1 = 1 --", ":name", "${env:HOME}"]
)
def test_run_sql_parameters_prevent_injection(spark, attack):
    # The injection payloads are synthetic test data.
    names_df = make_df(spark, "name string", [("Ann",), (attack,)])
    result_df = run_sql(
        spark, "SELECT * FROM t WHERE name = :name", {"t": names_df}, {"name": attack}
    )
    assert to_multiset(result_df) == to_multiset([(attack,)])


@pytest.mark.parametrize(
    "query", ["DROP VIEW t", "SELEC 1", "SELECT x FROM t", "TABLE other"]
)
def test_run_sql_fails_fast_on_invalid_query(spark, query):
    with pytest.raises(AnalysisException):
        run_sql(spark, query, {"t": spark.range(1)})


def test_sampling_is_deterministic_for_same_input_and_seed(spark):
    df = spark.range(2000)
    sampled = to_multiset(sample_rows(df, 50, seed=1))
    assert len(sampled) == 50
    assert to_multiset(sample_rows(spark.range(2000), 50, seed=1)) == sampled
    assert to_multiset(sample_rows(df, 50, seed=2)) != sampled


def test_duplicate_rows_are_sampled_proportionally(spark):
    for seed in range(3):
        sampled = to_multiset(sample_rows(make_skewed_df(spark, 30_000), 600, seed))
        assert sampled.total() == 600
        assert 155 < sampled[(7,)] < 245 and 155 < sampled[(None,)] < 245


def test_sampling_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    assert to_multiset(sample_rows(make_skewed_df(spark, 30), 200)) == to_multiset(
        make_skewed_df(spark, 30)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_match_brute_force_on_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((MAX_BIGINT, n) for n in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [(n, n + 1) for n in range(6000, 6100)] * 2
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)

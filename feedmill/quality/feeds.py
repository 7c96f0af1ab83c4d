"""Data quality checks that validate each fetch of a feed against expectations or earlier fetches.

Response bodies are first aggregated to one row of metrics per fetch, so each window partition
holds only one row per day for a single feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from feedmill.functions.json_values import matches_type, is_filled
from feedmill.functions.ratios import (
    Threshold,
    change_exceeds_threshold,
    ratio_to_double,
    relative_change,
    increase_within_threshold,
    make_ratio,
    ratio_or_zero,
)
from feedmill.operators.snapshots import diff_snapshots
from feedmill.operators.stack import union_tables
from feedmill.session import as_schema
from feedmill.sources.fetches import summarize_fetches
from feedmill.sources.json_inference import profile_fields
from feedmill.sources.json_pages import ParsedLog, read_records
from feedmill.sources.responses import FETCH_KEY, filter_by_endpoints

FieldsByEndpoint = Mapping[str, Sequence[str]]


def check_row_count(
    responses: DataFrame, min_rows: int = 1, threshold: Threshold = 0.05
) -> DataFrame:
    """Check each successful fetch for ``min_rows`` and flag row count changes above ``threshold``."""
    row_count = F.col("num_records")
    previous_count = F.col("previous")
    endpoint_window = Window.partitionBy("endpoint").orderBy("run_date")
    fetches_df = summarize_fetches(responses).filter("succeeded")
    return fetches_df.withColumn(
        "previous", F.lag(row_count).over(endpoint_window)
    ).select(
        *FETCH_KEY,
        row_count,
        (row_count >= min_rows).alias("passed"),
        previous_count,
        relative_change(row_count, previous_count).alias("ratio_change"),
        change_exceeds_threshold(row_count, previous_count, threshold).alias("alert"),
    )


def check_columns(responses: DataFrame, expected: FieldsByEndpoint) -> DataFrame:
    """Report ``expected`` fields absent from every record of a fetch. Nulls count as present."""
    missing_fields = F.filter("fields", lambda name: F.col("present")[name] == 0)
    fetches_df = summarize_fetches(
        filter_by_endpoints(responses, *expected),
        present=_distinct_field_names(expected),
    )
    fetches_df = _with_fields_to_check(fetches_df, expected).withColumn(
        "missing", F.array_sort(missing_fields)
    )
    return fetches_df.select(
        *FETCH_KEY,
        F.size("missing").alias("observed"),
        F.array_join("missing", ",").alias("missing"),
        (F.size("missing") == 0).alias("passed"),
    )


def check_null_spike(
    responses: DataFrame, key_fields: FieldsByEndpoint, max_increase: Threshold = 0.1
) -> DataFrame:
    """Check that the null rate of each key field increased by at most ``max_increase``.

    The baseline is the null rate of the feed's previous non-empty fetch, or 0 if there is none. An
    empty fetch has no null rate and fails the check.
    """
    row_count = F.col("num_records")
    null_rate = F.when(
        row_count > 0,
        make_ratio(row_count - F.col("filled")[F.col("field")], row_count),
    )
    baseline_window = (
        Window.partitionBy("endpoint", "field")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current_rate = F.col("current")
    baseline_rate = F.col("baseline")
    fetches_df = summarize_fetches(
        filter_by_endpoints(responses, *key_fields),
        filled=_distinct_field_names(key_fields),
    )
    return (
        _with_fields_to_check(fetches_df, key_fields)
        .withColumn("field", F.explode("fields"))
        .withColumn("current", null_rate)
        .withColumn(
            "baseline",
            ratio_or_zero(F.last(current_rate, ignorenulls=True).over(baseline_window)),
        )
        .select(
            *FETCH_KEY,
            "field",
            ratio_to_double(current_rate).alias("null_rate"),
            ratio_to_double(baseline_rate).alias("baseline_rate"),
            (ratio_to_double(current_rate) - ratio_to_double(baseline_rate)).alias(
                "observed"
            ),
            increase_within_threshold(current_rate, baseline_rate, max_increase).alias(
                "passed"
            ),
        )
    )


def check_field_types(
    responses: DataFrame, schemas: Mapping[str, StructType | str]
) -> DataFrame:
    """Count values that would load as null because their JSON type doesn't match the schema.

    ``schemas`` maps each endpoint to its declared schema. Returns one row per field for each fetch
    with usable records, with the counts of ``filled`` and ``wrongly_typed`` values.
    """

    def build_field_counts(field: StructField) -> Column:
        value = F.col("record")[field.name]
        return F.struct(
            F.lit(field.name).alias("field"),
            F.count_if(is_filled(value)).alias("filled"),
            F.count_if(is_filled(value) & ~matches_type(value, field.dataType)).alias(
                "wrongly_typed"
            ),
        )

    def check_endpoint(endpoint: str, schema: StructType) -> DataFrame:
        variant_schema = StructType(
            [StructField(name, VariantType()) for name in schema.names]
        )
        records_df = read_records(
            filter_by_endpoints(responses, endpoint), variant_schema
        )
        return records_df.groupBy(*FETCH_KEY).agg(
            F.array(*map(build_field_counts, schema)).alias("fields")
        )

    fetches_df = union_tables(
        [
            check_endpoint(endpoint, as_schema(schema))
            for endpoint, schema in schemas.items()
        ]
    )
    report_df = fetches_df.select(*FETCH_KEY, F.inline("fields"))
    return report_df.withColumn("passed", F.col("wrongly_typed") == 0)


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Report added fields, removed fields and type changes between non-empty fetches."""
    parsed_log = ParsedLog.of(responses).stored()
    non_empty_fetches_df = parsed_log.fetches().filter(
        F.col("succeeded") & (F.col("num_records") > 0)
    )
    changes_df = diff_snapshots(
        profile_fields(parsed_log.records(), by=FETCH_KEY),
        non_empty_fetches_df.select(*FETCH_KEY),
        key=["endpoint", "field"],
        values=["data_type"],
        labels=("added", "retyped", "removed"),
    )
    return changes_df.select(
        *FETCH_KEY,
        "field",
        "change",
        F.col("before.data_type").alias("old_type"),
        F.col("after.data_type").alias("new_type"),
    )


def _distinct_field_names(fields_by_endpoint: FieldsByEndpoint) -> list[str]:
    return sorted({name for fields in fields_by_endpoint.values() for name in fields})


def _with_fields_to_check(
    fetches_df: DataFrame, fields_by_endpoint: FieldsByEndpoint
) -> DataFrame:
    """Filter to successful fetches and add the ``fields`` to check for each endpoint."""
    fields_map = F.map_from_arrays(
        F.lit(list(fields_by_endpoint)),
        F.lit([list(f) for f in fields_by_endpoint.values()]),
    )
    return fetches_df.filter("succeeded").withColumn(
        "fields", fields_map[F.col("endpoint")]
    )

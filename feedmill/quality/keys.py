"""Key and row count checks that detect join fan-out and dropped rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.fingerprint import row_fingerprint
from feedmill.functions.ratios import Threshold, change_exceeds_threshold
from feedmill.functions.totals import sum_or_zero
from feedmill.operators.stack import union_tables


def check_duplicate_keys(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Count each table's null, duplicate and conflicting keys.

    A duplicate key is conflicting if its rows aren't all equal. Rows are compared by fingerprint,
    so only a few bytes per key are shuffled instead of the full table.
    """

    def check_table(name: str, df: DataFrame) -> DataFrame:
        key_stats = (
            df.select(
                F.col(key).alias("key"), row_fingerprint(df.schema).alias("print")
            )
            .groupBy("key")
            .agg(
                F.count("*").alias("rows"),
                (F.min("print") != F.max("print")).alias("differs"),
            )
        )
        row_count = F.col("rows")
        has_key = F.col("key").isNotNull()
        return key_stats.agg(
            F.lit(name).alias("table_name"),
            sum_or_zero(row_count).alias("num_records"),
            sum_or_zero(F.when(~has_key, row_count)).alias("null_ids"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_ids"),
            F.count_if(has_key & F.col("differs")).alias("conflicting_ids"),
            sum_or_zero(F.when(has_key, row_count - 1)).alias("surplus_rows"),
        )

    report = reduce(
        DataFrame.union, [check_table(name, df) for name, df in tables.items()]
    )
    return report.withColumn(
        "passed", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)
    )


def check_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Count the rows whose foreign key has no match in the referenced table.

    ``foreign_keys`` maps each foreign key to the column it references, both as ``table.column``.
    Both sides are counted per key in one aggregation, which avoids join skew from hot keys.
    """

    def select_keys(qualified_name: str, is_foreign: bool) -> DataFrame:
        table, _, column = qualified_name.partition(".")
        return tables[table].select(
            F.col(column).alias("key"), F.lit(is_foreign).alias("pointing")
        )

    def check_reference(foreign_key: str, referenced_key: str) -> DataFrame:
        key_stats = (
            union_tables(
                [select_keys(foreign_key, True), select_keys(referenced_key, False)]
            )
            .groupBy("key")
            .agg(
                F.count_if("pointing").alias("rows"),
                F.bool_and("pointing").alias("unknown"),
            )
        )
        row_count = F.col("rows")
        is_orphan = F.col("key").isNotNull() & F.col("unknown")
        return key_stats.agg(
            F.lit(foreign_key).alias("subject"),
            sum_or_zero(row_count).alias("num_records"),
            sum_or_zero(F.when(F.col("key").isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    report = reduce(
        DataFrame.union, [check_reference(fk, ref) for fk, ref in foreign_keys.items()]
    )
    return report.withColumn("passed", F.col("orphan_rows") == 0)


def reconcile_totals(
    sources: Mapping[str, DataFrame],
    marts: list[tuple[DataFrame, Mapping[str, str]]],
    tolerance: Threshold = 0.03,
) -> DataFrame:
    """Check that the mart totals for each source are within ``tolerance`` of its row count.

    Each mart is paired with a mapping from source name to the column whose sum should match that
    source's row count.
    """
    totals = [
        df.agg(F.lit(name).alias("subject"), F.count("*").alias("source_rows"))
        for name, df in sources.items()
    ]
    for mart, columns in marts:
        sums = mart.agg(
            *(sum_or_zero(F.col(c)).alias(source) for source, c in columns.items())
        )
        totals.append(sums.unpivot([], list(columns), "subject", "observed"))
    source_rows = F.col("source_rows")
    observed = F.col("observed")
    return (
        union_tables(totals)
        .groupBy("subject")
        .agg(
            sum_or_zero(source_rows).alias("source_rows"),
            sum_or_zero(observed).alias("observed"),
        )
        .withColumn(
            "passed", ~change_exceeds_threshold(observed, source_rows, tolerance)
        )
    )

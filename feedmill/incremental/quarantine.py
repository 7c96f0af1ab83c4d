"""Load the valid records of a feed and quarantine the rest with a reason instead of failing.

Both outputs are partitions of one table, so they are written in one pass and published together,
and reading one never scans the files of the other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.json_values import is_filled, cast_strict
from feedmill.session import as_schema
from feedmill.sources.json_forms import with_raw_records
from feedmill.sources.json_pages import parse_pages, cast_record
from feedmill.sources.responses import get_latest_responses, logged_dates
from feedmill.storage.warehouse import Warehouse

LOADED = "loaded"
WRONG_TYPE = "wrong_type"
MISSING_KEY = "missing_key"
WHOLE_PAGE_POSITION = -1

_POSITION_COLUMNS = ("run_date", "page_no", "position")


def classify_records(
    responses: DataFrame, schema: StructType | str, key: str
) -> DataFrame:
    """Assign exactly one ``outcome`` to each record and each invalid page of one endpoint.

    A record is ``wrong_type`` if a declared field holds a value of another JSON type, else
    ``missing_key`` if it has no ``key``, else ``loaded``. An invalid page becomes one row at
    position -1 with its ``problem`` as the outcome. Loaded rows carry the typed ``record``; all
    others carry their raw ``json`` text exactly as it was received.
    """
    schema, page_error = as_schema(schema), F.col("problem")

    def get_rejection_reason(raw: Column) -> Column:
        type_errors = (
            is_filled(raw[f.name]) & cast_strict(raw[f.name], f.dataType).isNull()
            for f in schema
        )
        return F.when(reduce(or_, type_errors), WRONG_TYPE).when(
            ~is_filled(raw[key]), MISSING_KEY
        )

    pages = parse_pages(get_latest_responses(responses), schema.names)
    pages = pages.withColumn("reasons", F.transform("records", get_rejection_reason))
    pages = with_raw_records(pages, wanted=F.exists("reasons", F.isnotnull))
    # Do this before the explode to avoid copying the whole page body for every record.
    pages = pages.withColumn("bad_body", F.when(page_error.isNotNull(), F.col("body")))
    exploded = F.posexplode_outer(F.arrays_zip("records", "reasons", "texts")).alias(
        "position", "item"
    )
    items = pages.select("run_date", "page_no", page_error, "bad_body", exploded)

    reason = F.coalesce(page_error, "item.reasons")
    return items.filter(page_error.isNotNull() | F.col("position").isNotNull()).select(
        "run_date",
        "page_no",
        F.coalesce("position", F.lit(WHOLE_PAGE_POSITION)).alias("position"),
        F.coalesce(reason, F.lit(LOADED)).alias("outcome"),
        F.when(reason.isNull(), cast_record(F.col("item.records"), schema)).alias(
            "record"
        ),
        F.when(reason.isNotNull(), F.coalesce("item.texts", "bad_body")).alias("json"),
    )


def load_with_quarantine(
    responses: DataFrame,
    warehouse: Warehouse,
    table: str,
    schema: StructType | str,
    key: str,
) -> None:
    """Write one endpoint's records to ``table``, partitioned by ``run_date`` and ``quarantined``.

    Every date in ``responses`` is overwritten, even if it yields no rows; other dates are
    unchanged. Read the two outputs with ``read_loaded`` and ``read_quarantine``.
    """
    classified = classify_records(responses, schema, key)
    classified = classified.withColumn("quarantined", F.col("outcome") != LOADED)
    run_dates = logged_dates(responses)
    warehouse.publish(
        warehouse.stage_dates(
            table, classified, "run_date", run_dates, then_by="quarantined"
        )
    )


def read_loaded(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the valid records with their run date, page number and position."""
    return (
        warehouse.read(table)
        .filter(~F.col("quarantined"))
        .select(*_POSITION_COLUMNS, "record.*")
    )


def read_quarantine(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the rejected pages and records with their positions, ``reason`` and raw ``json``."""
    rejected = warehouse.read(table).filter("quarantined")
    return rejected.select(*_POSITION_COLUMNS, F.col("outcome").alias("reason"), "json")

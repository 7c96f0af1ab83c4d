"""Infer the columns of JSON feeds from all of their records, never from a sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedmill.functions import json_values
from feedmill.functions.json_values import (
    ARRAY,
    OBJECT,
    TEXT,
    column_type,
    kind,
    type_code,
)
from feedmill.session import create_local_df
from feedmill.sources.responses import FETCH_KEY


@dataclass(frozen=True)
class InferenceOptions:
    """How to infer a feed's columns.

    Values of mixed types become text, and integers beside fractions become doubles. With
    ``keep_mixed`` both become variants, which keep each value and its type. ``keep_whole`` lists
    dotted paths, such as those of objects keyed by ids, that are stored like mixed values instead
    of being taken apart. ``max_columns``, if set, refuses a feed with more fields at all depths.
    """

    keep_mixed: bool = False
    keep_whole: tuple[str, ...] = ()
    max_columns: int | None = None


def profile_fields(records: DataFrame, by: Sequence[str] = ("endpoint",)) -> DataFrame:
    """Describe every top-level field of records parsed as maps, for each endpoint or each fetch.

    ``column_no`` numbers the fields by first appearance. ``data_type`` is the narrowest of bigint,
    double, boolean, struct and array that holds all values, and otherwise string; ``kinds`` has a
    bit for each JSON type among them. ``present`` counts the records that have the field and
    ``filled`` those in which it isn't null.
    """
    # Most records share their names and value types with many others, so they are counted by
    # shape first. Page and position make one number, which keeps that aggregation hash-based.
    place_in_fetch = F.col("page_no").cast("decimal(19,0)") * 2**31 + F.col("position")
    shapes = records.groupBy(
        *FETCH_KEY,
        F.map_keys("record").alias("names"),
        F.transform(F.map_values("record"), type_code).alias("codes"),
    ).agg(F.min(place_in_fetch).alias("first_record"), F.count("*").alias("records"))
    members = F.posexplode(F.map_from_arrays("names", "codes"))
    fields = (
        shapes.select(
            *FETCH_KEY,
            "first_record",
            "records",
            members.alias("place", "field", "code"),
        )
        .withColumn("kind", kind(F.col("code")))
        .groupBy(*by, "field")
        .agg(
            F.min(F.struct("run_date", "first_record", "place")).alias("first_seen"),
            F.coalesce(F.bit_or("kind"), F.lit(TEXT)).alias("kinds"),
            F.sum("records").alias("present"),
            F.sum(F.when(F.isnotnull("kind"), F.col("records")).otherwise(0)).alias(
                "filled"
            ),
        )
    )
    return fields.select(
        *by,
        "field",
        (F.row_number().over(Window.partitionBy(*by).orderBy("first_seen")) - 1).alias(
            "column_no"
        ),
        column_type(F.col("kinds")).alias("data_type"),
        "present",
        "filled",
        "kinds",
    )


def infer_schema(
    records: DataFrame, inference: InferenceOptions = InferenceOptions()
) -> StructType:
    """A schema that has room for every value of one endpoint's records, parsed as maps.

    The types of each field path are merged over all records, so they depend on which values occur
    and not on how many or in which combinations. Each level of nesting takes one more pass over
    ``records``, which should be stored. Records without any field give no columns.
    """
    rows = _collect_path_types(profile_fields(records), inference, seen=0)
    rows.sort(key=lambda row: row.column_no)
    level = [_FieldPath(row, (row.field,)) for row in rows]
    columns, seen = list(level), len(level)

    values = records.select(F.explode("record").alias("field", "value"))
    while parents := [path for path in level if path.is_taken_apart(inference)]:
        values = _explode_children(values, parents)
        kinds = F.coalesce(
            F.bit_or(kind(type_code(F.col("value")))), F.lit(TEXT)
        ).alias("kinds")
        level = []
        for row in sorted(
            _collect_path_types(
                values.groupBy("parent", "field").agg(kinds), inference, seen
            )
        ):
            level.append(parents[row.parent].add_member(row))
        seen += len(level)
    return StructType(
        [StructField(c.row.field, c.data_type(inference)) for c in columns]
    )


@dataclass
class _FieldPath:
    """A field at any depth, or the items of an array, with the ``row`` that lists its kinds."""

    row: Row
    names: tuple[str, ...]
    members: list[_FieldPath] = field(default_factory=list)

    def is_taken_apart(self, inference: InferenceOptions) -> bool:
        nested = self.row.kinds in (OBJECT, ARRAY)
        return nested and ".".join(self.names) not in inference.keep_whole

    def add_member(self, row: Row) -> _FieldPath:
        names = (*self.names, row.field) if self.row.kinds == OBJECT else self.names
        self.members.append(_FieldPath(row, names))
        return self.members[-1]

    def data_type(self, inference: InferenceOptions) -> DataType:
        kinds = self.row.kinds
        members = [
            StructField(m.row.field, m.data_type(inference)) for m in self.members
        ]
        if members:
            return (
                StructType(members)
                if kinds == OBJECT
                else ArrayType(members[0].dataType)
            )
        if kinds == ARRAY and self.is_taken_apart(inference):
            return ArrayType(StringType())
        if inference.keep_mixed and (kinds.bit_count() > 1 or kinds in (OBJECT, ARRAY)):
            return VariantType()
        return json_values.SCALAR_TYPES.get(kinds, StringType())


def _explode_children(values: DataFrame, parents: Sequence[_FieldPath]) -> DataFrame:
    """The members and items of the values at some paths, with the number of their ``parent``."""
    key = values.drop("value").schema
    paths = [
        {**{name: path.row[name] for name in key.names}, "number": number}
        for number, path in enumerate(parents)
    ]
    paths = create_local_df(
        values.sparkSession, paths, StructType([*key]).add("number", "integer")
    )
    value = F.col("value")
    members = F.map_entries(value.try_cast("map<string, variant>"))
    items = F.transform(
        value.try_cast("array<variant>"),
        lambda item: F.struct(F.lit("").alias("key"), item.alias("value")),
    )
    # There is one path for each nested column of the schema, however many records there are.
    nested = values.join(F.broadcast(paths), key.names)
    nested = nested.select("number", F.inline(F.coalesce(members, items)))
    return nested.toDF("parent", "field", "value")


def _collect_path_types(
    paths: DataFrame, inference: InferenceOptions, seen: int
) -> list[Row]:
    if inference.max_columns is None:
        return paths.collect()
    rows = paths.take(inference.max_columns - seen + 1)
    if seen + len(rows) > inference.max_columns:
        raise ValueError(
            f"the feed has more than {inference.max_columns} fields; "
            "declare a schema, name objects in keep_whole or raise max_columns"
        )
    return rows

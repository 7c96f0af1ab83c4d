"""Supported JSON layouts for tabular feeds, and the parsers that convert them to records.

Field names are matched exactly. If an object has duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedmill.functions.json_values import ARRAY, OBJECT, kind, member, type_code

BAD_JSON = "bad_json"
UNEQUAL_LENGTHS = "unequal_lengths"
ROW_LABEL = "row_label"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_VARIANT_MAP_TYPE = MapType(StringType(), VariantType())
_VARIANT_ARRAY_TYPE = ArrayType(VariantType())


@dataclass(frozen=True)
class JsonLayout:
    """The layout of the rows in a JSON page. ``shape`` is one of:

    - ``records``: an array of objects.
    - ``columns``: an object of equal-length arrays.
    - ``either``: ``records`` or ``columns``, detected per page.
    - ``scalars``: an array of scalars or nulls, each a row with the field "0".
    - ``arrays``: an array of arrays, each a row with the fields "0", "1" and so on.
    - ``objects``: a column-oriented object of objects. Each inner key is a ``row_label``.

    ``records_path`` is the key path from the response envelope to the payload. ``envelope`` maps
    field names to paths in the envelope. Their values are added to every record on the page,
    overriding record fields with the same name.
    """

    shape: str = "records"
    records_path: tuple[str, ...] = ()
    envelope: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def __post_init__(self) -> None:
        if self.shape not in _READERS:
            raise ValueError(
                f"{self.shape!r} is not a form; known: {', '.join(sorted(_READERS))}"
            )
        if self.envelope and not self.records_path:
            raise ValueError("only a feed with a records_path has envelope fields")

    def fields_for(self, columns: Sequence[str]) -> list[str]:
        """Return each column's source field: its name, or its index for positional layouts."""
        if self.shape not in ("scalars", "arrays"):
            return list(columns)
        positional = [name for name in columns if name not in dict(self.envelope)]
        return [
            str(positional.index(name)) if name in positional else name
            for name in columns
        ]


class ParsedPages(NamedTuple):
    """Pages with intermediate columns, plus expressions for their parse errors and records."""

    pages: DataFrame
    flaw: Column
    records: Column


def parse_bodies(
    responses: DataFrame, fields: Sequence[str] | None, form: JsonLayout
) -> ParsedPages:
    """Parse each ``body`` once into records: structs of ``fields``, or maps if ``fields`` is None.

    Values are variants. Maps preserve the source field order, except inside an envelope, where
    the parser sorts fields by name.
    """
    # Without this, a duplicate key in a nested object would invalidate the page. Spark reads the
    # setting at execution time, so it must remain set after this call returns.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if form == RECORDS and fields is not None:
        record_schema = StructType(
            [StructField(name, VariantType()) for name in fields]
        )
        pages, records = _parse(responses, ArrayType(record_schema))
        return ParsedPages(pages, _flag_null_items(records), records)

    pages, parse_error, records = _READERS[form.shape](
        _Payload(responses, form.records_path)
    )
    if form.envelope:
        records = _with_envelope(records, form)
    if fields is not None:
        records = F.transform(
            records, lambda row: F.struct(*(row[f].alias(f) for f in fields))
        )
    return ParsedPages(pages, parse_error, records)


def with_raw_records(pages: DataFrame, wanted: Column) -> DataFrame:
    """Add ``texts``: each record's raw JSON on ``wanted`` pages, and an empty array on the rest.

    Expects the ``records`` layout. The body is split after every brace outside a string literal.
    An opening brace starts a record if all preceding braces are balanced.
    """
    token_pattern = F.lit(r'\G(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]')
    tokens = F.col("_pieces")
    starts = F.col("_starts")
    open_brace_indices = F.array_compact(
        F.transform(tokens, lambda token, i: F.when(token.endswith("{"), i))
    )

    def extract_raw_record(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(tokens))
        return F.concat(
            F.lit("{"), F.array_join(F.slice(tokens, start + 2, end - start - 1), "")
        )

    return (
        pages.withColumn(
            "_pieces", F.when(wanted, F.regexp_extract_all("body", token_pattern, 0))
        )
        .withColumn(
            "_starts",
            F.filter(open_brace_indices, lambda i, num_opened: i == 2 * num_opened),
        )
        .withColumn(
            "texts", F.coalesce(F.transform(starts, extract_raw_record), F.array())
        )
        .drop("_pieces", "_starts")
    )


def _parse(
    pages: DataFrame,
    data_type: DataType,
    name: str = "_content",
    condition: Column | None = None,
) -> tuple[DataFrame, Column]:
    """Parse ``body`` into a new column, null unless the entire body is JSON of ``data_type``.

    ``from_json`` stops after the first complete value and ignores trailing content. To detect
    this, the body is wrapped in an object between two copies of its checksum. These are the
    object's only keys if and only if the body is exactly one JSON value.
    """
    body = F.col("body") if condition is None else F.when(condition, F.col("body"))
    checksum = F.xxhash64("body").cast("string")
    wrapped = F.concat(
        F.lit('{"page":{"'),
        checksum,
        F.lit('":'),
        body,
        F.lit(',"'),
        checksum,
        F.lit('":null}}'),
    )
    wrapper_schema = StructType().add("page", MapType(StringType(), data_type))
    wrapper_schema.add("corrupt", StringType())
    pages = pages.withColumn(
        "_json", F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = F.isnull("_json.corrupt") & (
        F.map_keys("_json.page") == F.array_repeat(checksum, 2)
    )
    return pages.withColumn(
        name, F.when(is_valid, F.get(F.map_values("_json.page"), 0))
    ), F.col(name)


class _Payload:
    """The part of each body that contains the rows. ``pages`` accumulates intermediate columns."""

    def __init__(self, responses: DataFrame, path: Sequence[str]):
        self.pages, self._inner = responses, None
        if path:
            self.pages, envelope = _parse(responses, VariantType(), "_envelope")
            self._inner = reduce(member, path, envelope)

    def read_as(self, data_type: DataType, name: str) -> Column:
        """Parse the payload as an array or map, returning null on a type mismatch."""
        if self._inner is not None:
            return self.keep(name, self._inner.try_cast(data_type))
        start_pattern = r"^\s*\[" if isinstance(data_type, ArrayType) else r"^\s*\{"
        self.pages, value = _parse(
            self.pages, data_type, name, F.col("body").rlike(start_pattern)
        )
        return value

    def keep(self, name: str, value: Column) -> Column:
        """Add ``value`` as a column so it is evaluated once per page rather than at every use."""
        self.pages = self.pages.withColumn(name, value)
        return F.col(name)


def _flag_null_items(items: Column) -> Column:
    return F.when(items.isNull() | F.exists(items, F.isnull), BAD_JSON)


def _deduplicate_fields(members: Column) -> Column:
    """Deduplicate an object's keys, keeping each key's first position and last value."""
    names = F.map_keys(members)
    values = F.map_values(members)

    def get_last_value(name: Column) -> Column:
        return F.element_at(
            values, -F.array_position(F.reverse(names), name).cast("int")
        )

    distinct_names = F.array_distinct(names)
    deduplicated = F.map_from_arrays(
        distinct_names, F.transform(distinct_names, get_last_value)
    )
    return F.when(F.size(distinct_names) < F.size(names), deduplicated).otherwise(
        members
    )


def _read_records(content: _Payload) -> ParsedPages:
    records = content.read_as(ArrayType(_VARIANT_MAP_TYPE), "_records")
    return ParsedPages(
        content.pages,
        _flag_null_items(records),
        F.transform(records, _deduplicate_fields),
    )


def _extract_columns(content: _Payload, column_type: DataType) -> Column:
    members = _deduplicate_fields(content.read_as(_VARIANT_MAP_TYPE, "_members"))
    columns = F.transform_values(
        members, lambda _, values: values.try_cast(column_type)
    )
    return content.keep("_columns", columns)


def _read_columns(content: _Payload) -> ParsedPages:
    columns = _extract_columns(content, _VARIANT_ARRAY_TYPE)
    lengths = F.transform(F.map_values(columns), F.array_size)
    has_unequal_lengths = F.array_min(lengths) != F.array_max(lengths)
    parse_error = _flag_null_items(lengths).when(has_unequal_lengths, UNEQUAL_LENGTHS)

    def build_record(_: Column, position: Column) -> Column:
        return F.transform_values(columns, lambda _, values: F.get(values, position))

    placeholders = F.array_repeat(F.lit(0), F.coalesce(F.array_max(lengths), F.lit(0)))
    return ParsedPages(
        content.pages, parse_error, F.transform(placeholders, build_record)
    )


def _read_records_or_columns(content: _Payload) -> ParsedPages:
    as_records = _read_records(content)
    as_columns = _read_columns(content)
    is_records_layout = as_records.flaw.isNull()
    records = F.when(is_records_layout, as_records.records).otherwise(
        as_columns.records
    )
    return ParsedPages(
        content.pages, F.when(~is_records_layout, as_columns.flaw), records
    )


def _read_scalars(content: _Payload) -> ParsedPages:
    items = content.read_as(_VARIANT_ARRAY_TYPE, "_items")
    has_nested = F.exists(items, lambda item: kind(type_code(item)).isin(OBJECT, ARRAY))
    records = F.transform(items, lambda item: F.create_map(F.lit("0"), item))
    return ParsedPages(
        content.pages, F.when(items.isNull() | has_nested, BAD_JSON), records
    )


def _read_arrays(content: _Payload) -> ParsedPages:
    def build_record(values: Column) -> Column:
        return F.map_from_arrays(
            F.transform(values, lambda _, i: i.cast("string")), values
        )

    rows = content.read_as(ArrayType(_VARIANT_ARRAY_TYPE), "_rows")
    return ParsedPages(
        content.pages, _flag_null_items(rows), F.transform(rows, build_record)
    )


def _read_objects(content: _Payload) -> ParsedPages:
    """Group cells into rows by label, sorting shorter labels first to get numeric order."""

    def extract_cells(column: Column) -> Column:
        def build_cell(entry: Column) -> Column:
            label = F.struct(
                F.length(entry.key).alias("length"), entry.key.alias("text")
            )
            field = F.struct(column.key.alias("key"), entry.value.alias("value"))
            return F.struct(label.alias("label"), field.alias("field"))

        return F.transform(F.map_entries(column.value), build_cell)

    def compare_labels(a: Column, b: Column) -> Column:
        return F.when(a.label < b.label, -1).when(a.label > b.label, 1).otherwise(0)

    def mark_row_start(cell: Column, index: Column) -> Column:
        return F.when(~cell.label.eqNullSafe(F.get(cells, index - 1).label), index)

    def build_record(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(cells))
        label = F.create_map(F.lit(ROW_LABEL), cells[start].label.text.cast("variant"))
        fields = F.map_from_entries(F.slice(cells, start + 1, end - start).field)
        return F.map_concat(
            label, F.map_filter(fields, lambda name, _: name != ROW_LABEL)
        )

    columns = _extract_columns(content, _VARIANT_MAP_TYPE)
    cells = F.flatten(F.transform(F.map_entries(columns), extract_cells))
    cells = content.keep("_cells", F.array_sort(cells, compare_labels))
    starts = content.keep(
        "_starts", F.array_compact(F.transform(cells, mark_row_start))
    )
    return ParsedPages(
        content.pages,
        F.when(cells.isNull(), BAD_JSON),
        F.transform(starts, build_record),
    )


def _with_envelope(records: Column, form: JsonLayout) -> Column:
    names = [name for name, _ in form.envelope]
    values = F.array(
        *(reduce(member, path, F.col("_envelope")) for _, path in form.envelope)
    )

    def merge_fields(record: Column, envelope_fields: Column) -> Column:
        return F.map_concat(
            F.map_filter(record, lambda name, _: ~name.isin(names)), envelope_fields
        )

    envelope_maps = F.array_repeat(
        F.map_from_arrays(F.lit(names), values), F.size(records)
    )
    return F.zip_with(records, envelope_maps, merge_fields)


_READERS = {
    "records": _read_records,
    "columns": _read_columns,
    "either": _read_records_or_columns,
    "scalars": _read_scalars,
    "arrays": _read_arrays,
    "objects": _read_objects,
}

RECORDS = JsonLayout("records")
COLUMNS = JsonLayout("columns")
EITHER = JsonLayout("either")

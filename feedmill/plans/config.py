"""Load and validate the YAML files that declare tables. See the README for the supported keys.

All errors that can be detected from the config alone are reported at load time, before a refresh
writes anything.
"""

from __future__ import annotations

import inspect
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import yaml

from feedmill.functions.text import quote_identifier
from feedmill.plans.operations import OPERATIONS, Operation
from feedmill.quality.checks import Check, parse_check
from feedmill.sources.http import Headers
from feedmill.sources.json_forms import EITHER, RECORDS, JsonLayout
from feedmill.sources.json_inference import InferenceOptions
from feedmill.sources.landing import PAGE_PLACEHOLDER, StopCondition, Feed
from feedmill.storage.warehouse import validate_name

ALL = "*"
API_FETCH, TRANSFORM = "api_fetch", "transform"

_COMMON_KEYS = {
    "type",
    "description",
    "single_file",
    "plain_export",
    "preview_order",
    "checks",
}
_PAGE_COUNTS = ("expected_pages", "max_failed_pages", "max_pages")
_FETCH_KEYS = {
    *_COMMON_KEYS,
    *("url", "endpoint", "headers", "basic_auth", "end", *_PAGE_COUNTS),
    *("form", "records_path", "envelope_fields"),
    *(
        "schema",
        "keep_mixed",
        "keep_whole",
        "max_columns",
        "keep_position",
        "all_days",
        "strict",
    ),
}
_OPERATION_KEYS = {*_COMMON_KEYS, "depends_on", "args"}
_TRANSFORM_KEYS = {*_OPERATION_KEYS, "sql_file"}


class ConfigError(ValueError):
    """Raised when a config or table selection is invalid."""


@dataclass(frozen=True, kw_only=True)
class Table:
    """Base class for table definitions."""

    name: str
    group: str
    description: str
    inputs: tuple[str, ...] = ()
    single_file: bool = False
    plain_export: bool = False
    preview_order: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()


@dataclass(frozen=True, kw_only=True)
class FetchedTable(Table):
    """A table ingested from a feed. If ``schema`` is not set, it is inferred on every run.

    Records come from the current run's fetch, which must have succeeded. With ``all_days`` they
    come from every valid page in the log; invalid pages are reported, or fail the table if
    ``strict`` is set.
    """

    feed: Feed
    schema: str | None = None
    inference: InferenceOptions = InferenceOptions()
    keep_position: bool = False
    all_days: bool = False
    strict: bool = False


@dataclass(frozen=True, kw_only=True)
class DerivedTable(Table):
    """A table built from its inputs by ``operation`` or ``sql``, or by a union if neither is set.

    ``sources`` are the inputs owned by another job.
    """

    sources: frozenset[str] = frozenset()
    operation: Operation | None = None
    sql: str | None = None
    args: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_stack(self) -> bool:
        return self.operation is None and self.sql is None


@dataclass(frozen=True)
class Schedule:
    """A named selection of tables. ``cron`` tells the external scheduler when to run it."""

    name: str
    cron: str | None
    tables: tuple[str, ...]


@dataclass(frozen=True)
class Config:
    """The configuration of one job, with its tables in dependency order."""

    group: str
    sources: tuple[str, ...]
    tables: tuple[Table, ...]
    schedules: tuple[Schedule, ...]


def load_config(
    path: str | Path,
    group: str | None = None,
    operations: Mapping[str, Operation] = OPERATIONS,
) -> Config:
    """Load a config file. ``group`` defaults to its stem; SQL paths are relative to its folder."""
    path = Path(path)
    try:
        raw_config = yaml.safe_load(path.read_text(encoding="utf-8"))
        return parse_config(
            raw_config or {}, group or path.stem, path.parent, operations
        )
    except (OSError, yaml.YAMLError, ConfigError) as error:
        raise ConfigError(f"{path}: {error}") from error


def parse_config(
    raw_config: Mapping[str, Any],
    group: str,
    base_dir: Path = Path(),
    operations: Mapping[str, Operation] = OPERATIONS,
) -> Config:
    """Parse and validate a config mapping. Pass ``operations`` to add custom table types."""
    _check_keys(raw_config, {"sources", "assets", "schedules"})
    sources = _parse_names(raw_config.get("sources"))
    tables: dict[str, Table] = {}
    for name, settings in _parse_mapping(raw_config.get("assets")).items():
        try:
            if validate_name(name) in sources:
                raise ConfigError("it is also listed as a source")
            tables[name] = _table(
                name, _parse_mapping(settings), group, sources, base_dir, operations
            )
            _check_known(
                tables[name].inputs, {*sources, *tables} - {name}, "an earlier table"
            )
        except (OSError, ValueError) as error:
            raise ConfigError(f"table {name!r}: {error}") from error
    schedules = [
        _parse_schedule(settings, tables)
        for settings in raw_config.get("schedules") or ()
    ]
    return Config(group, sources, tuple(tables.values()), tuple(schedules))


def select_tables(
    configs: Sequence[Config], selection: str | Iterable[str] = ALL
) -> list[Table]:
    """Return the selected tables across configs in dependency order. Names must match exactly."""
    tables: dict[str, Table] = {}
    dependencies: set[str] = set()
    feeds: dict[str, Feed] = {}
    for table in (table for config in configs for table in config.tables):
        if table.name in tables:
            raise ConfigError(f"table {table.name!r} is declared in two configs")
        if table.name in dependencies:
            raise ConfigError(
                f"the config of {table.name!r} must come before those that read it"
            )
        if isinstance(table, FetchedTable):
            if feeds.setdefault(table.feed.endpoint, table.feed) != table.feed:
                raise ConfigError(
                    f"table {table.name!r} needs an 'endpoint' name of its own"
                )
        tables[table.name] = table
        dependencies.update(table.inputs)
    selected_names = _parse_selection(selection, tables)
    return [table for name, table in tables.items() if name in selected_names]


def scheduled_tables(configs: Sequence[Config], schedule_name: str) -> tuple[str, ...]:
    """Return the names of the tables selected by the given schedule."""
    schedules = {s.name: s for config in configs for s in config.schedules}
    _check_known([schedule_name], schedules, "a schedule")
    return schedules[schedule_name].tables


def _table(
    name: str,
    settings: Mapping[str, Any],
    group: str,
    sources: Collection[str],
    base_dir: Path,
    operations: Mapping[str, Operation],
) -> Table:
    checks = settings.get("checks") or ()
    common = {
        "name": name,
        "group": group,
        "single_file": bool(settings.get("single_file")),
        "plain_export": bool(settings.get("plain_export")),
        "preview_order": _parse_names(settings.get("preview_order")),
        "checks": tuple(
            parse_check({**_parse_mapping(check), "table": name}) for check in checks
        ),
    }
    table_type = settings.get("type", TRANSFORM)
    if table_type == API_FETCH:
        return _parse_fetched_table(settings, common)
    _check_known([table_type], [API_FETCH, TRANSFORM, *operations], "a type")
    _check_keys(
        settings, _TRANSFORM_KEYS if table_type == TRANSFORM else _OPERATION_KEYS
    )

    inputs = _parse_names(settings.get("depends_on"))
    args = _parse_mapping(settings.get("args"))
    operation, sql = operations.get(table_type), None
    if operation:
        try:
            inspect.signature(operation).bind(*inputs, **args)
        except TypeError as error:
            raise ConfigError(
                f"its inputs and args don't fit {table_type}: {error}"
            ) from error
    elif settings.get("sql_file"):
        sql = (base_dir / settings["sql_file"]).read_text(encoding="utf-8")
    else:
        _check_keys(args, {"source_column", "exact_integers"})
    return DerivedTable(
        **common,
        description=settings.get("description")
        or f"Built from {', '.join(inputs) or 'nothing'}",
        inputs=inputs,
        sources=frozenset(inputs) & frozenset(sources),
        operation=operation,
        sql=sql,
        args=args,
    )


def _parse_fetched_table(
    settings: Mapping[str, Any], common: Mapping[str, Any]
) -> FetchedTable:
    _check_keys(settings, _FETCH_KEYS)
    feed, schema = _parse_feed(settings, common["name"]), settings.get("schema")
    if isinstance(schema, Mapping):
        schema = ", ".join(
            f"{quote_identifier(str(name))} {dtype}" for name, dtype in schema.items()
        )
    return FetchedTable(
        **common,
        description=settings.get("description") or f"The records of {feed.url}",
        feed=feed,
        schema=schema,
        inference=InferenceOptions(
            keep_mixed=bool(settings.get("keep_mixed")),
            keep_whole=_parse_names(settings.get("keep_whole")),
            **_parse_counts(settings, ["max_columns"]),
        ),
        **{
            flag: bool(settings.get(flag))
            for flag in ("keep_position", "all_days", "strict")
        },
    )


def _parse_feed(settings: Mapping[str, Any], table_name: str) -> Feed:
    url = settings.get("url")
    if not url or not isinstance(url, str):
        raise ConfigError("it needs a url")
    stop_keys = ["empty_pages", "status", "last_page"]
    _check_keys(settings.get("end"), stop_keys)
    stop_options = _parse_counts(_parse_mapping(settings.get("end")), stop_keys)
    headers = tuple(
        (str(name), str(v))
        for name, v in _parse_mapping(settings.get("headers")).items()
    )
    return Feed(
        settings.get("endpoint")
        or urlsplit(url).path.rstrip("/").rpartition("/")[2]
        or table_name,
        url,
        _parse_form(settings, paged=PAGE_PLACEHOLDER in url),
        end=StopCondition(**stop_options) if stop_options else Feed.end,
        headers=Headers(headers, settings.get("basic_auth")),
        **_parse_counts(settings, _PAGE_COUNTS),
    )


def _parse_form(settings: Mapping[str, Any], paged: bool) -> JsonLayout:
    path, fields = _path(settings.get("records_path")), settings.get("envelope_fields")
    fields = (
        fields
        if isinstance(fields, Mapping)
        else {name: [name] for name in _parse_names(fields)}
    )
    # In a paginated feed, a JSON object is far more likely to be an error response than a record.
    shape = settings.get("form", (RECORDS if paged or path else EITHER).shape)
    return JsonLayout(
        str(shape),
        path,
        tuple((name, _path(source)) for name, source in fields.items()),
    )


def _path(value: Any) -> tuple[str, ...]:
    """Parse a field path from a dotted string or a list of names, which may contain dots."""
    _parse_names(value)
    return tuple(value.split(".") if isinstance(value, str) else value or ())


def _parse_counts(settings: Mapping[str, Any], keys: Sequence[str]) -> dict[str, int]:
    counts = {key: settings[key] for key in keys if key in settings}
    for key, count in counts.items():
        if not isinstance(count, int) or count < 1:
            raise ConfigError(f"{key} must be a positive number")
    return counts


def _parse_schedule(settings: Any, table_names: Collection[str]) -> Schedule:
    _check_keys(settings, {"name", "cron", "asset_selection"})
    if not settings.get("name"):
        raise ConfigError("every schedule needs a name")
    selected_names = _parse_selection(settings.get("asset_selection", ALL), table_names)
    return Schedule(settings["name"], settings.get("cron"), selected_names)


def _parse_selection(
    selection: str | Iterable[str], table_names: Collection[str]
) -> tuple[str, ...]:
    names = _parse_names(selection)
    if names == (ALL,):
        return tuple(table_names)
    _check_known(names, table_names, "a declared table")
    return names


def _parse_names(value: Any) -> tuple[str, ...]:
    """Parse a name or a list of names, removing duplicates and preserving order."""
    names = [value] if isinstance(value, str) else value or ()
    if isinstance(names, Iterable) and not isinstance(names, Mapping):
        names = list(names)
        if all(isinstance(name, str) for name in names):
            return tuple(dict.fromkeys(names))
    raise ConfigError(f"expected a list of names, found {value!r}")


def _parse_mapping(value: Any) -> Mapping[str, Any]:
    if value is not None and not isinstance(value, Mapping):
        raise ConfigError(f"expected a mapping, found {value!r}")
    return value or {}


def _check_keys(settings: Any, allowed: Collection[str]) -> None:
    _check_known(_parse_mapping(settings), allowed, "a key here")


def _check_known(
    names: Iterable[str], known: Collection[str], description: str
) -> None:
    for name in names:
        if name not in known:
            choices = ", ".join(sorted(known)) or "none"
            raise ConfigError(f"{name!r} is not {description}; known: {choices}")

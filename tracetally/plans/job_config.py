"""JSON config for a single rollup job. See the README for the supported keys."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from importlib import resources

from tracetally.plans.errors import ConfigError
from tracetally.plans.names import make_unique_name
from tracetally.plans.rollup_spec import (
    GroupField,
    Measure,
    RollupSpec,
    validate_window,
    is_integer,
)
from tracetally.plans.sort_keys import SortKey
from tracetally.plans.table_spec import TableColumn, TableSpec

log = logging.getLogger(__name__)

DEFAULT_CLUSTER_SHARDS = 4


@dataclass(frozen=True)
class Connection:
    """Connection settings for a job that writes to a database instead of files."""

    host: str = ""
    database: str = "default"
    cluster: str = ""
    username: str = "default"
    password: str = field(default="", repr=False)


@dataclass(frozen=True)
class JobConfig:
    """A rollup definition and its target table.

    If ``max_ahead_seconds`` is set, streaming jobs drop events whose event time is more than
    that many seconds ahead of their arrival time.
    """

    rollup: RollupSpec
    table: TableSpec
    connection: Connection = Connection()
    max_ahead_seconds: int | None = None

    def __post_init__(self) -> None:
        max_ahead = self.max_ahead_seconds
        if max_ahead is not None and (not is_integer(max_ahead) or max_ahead < 0):
            raise ConfigError(
                "clock", f"{max_ahead!r} is no number of seconds that a clock may lead"
            )

    @classmethod
    def from_json(cls, text: str | None) -> JobConfig:
        """Parse a config strictly, raising the first :class:`ConfigError` even if recoverable."""
        config, errors = read_config(text)
        if errors:
            raise errors[0]
        return config


def read_config(text: str | None) -> tuple[JobConfig, list[ConfigError]]:
    """Parse JSON into a runnable config and return it with any recoverable errors.

    An invalid aggregation definition raises :class:`ConfigError`. An invalid time or table
    setting, such as an unknown column type, is recoverable and falls back to its default.
    """
    document, errors = _parse_document(text), []
    rollup = _parse_rollup_spec(document)
    with _collect_config_errors(errors):
        allowed_lateness = document.get("allowanceSeconds", rollup.allowance_seconds)
        rollup = replace(rollup, allowance_seconds=allowed_lateness)
    with _collect_config_errors(errors):
        offset = document.get("utcOffsetHours", rollup.utc_offset_hours)
        rollup = replace(rollup, utc_offset_hours=offset)

    db = document.get("db") or {}
    if not isinstance(db, dict):
        errors.append(ConfigError("table", "db is not a JSON object"))
        db = {}
    table = _table(_get_objects(document, "dbFields"), db, errors)
    time_col = table.columns[0]
    measure_col = table.columns[-1]
    rollup = replace(
        rollup,
        keeps_milliseconds=time_col.stored_as.digits > 0,
        wide_sums=measure_col.type != "Int64",
    )
    settings = {
        name: str(db[name]) for name in Connection.__annotations__ if db.get(name)
    }
    config = JobConfig(rollup, table, Connection(**settings))
    with _collect_config_errors(errors):
        config = replace(config, max_ahead_seconds=document.get("maxAheadSeconds"))
    return config, errors


def load_bundled_json(name: str) -> dict:
    """Load the bundled config ``<name>.json`` as a dict."""
    return json.loads(resources.files(__package__).joinpath(f"{name}.json").read_text())


def load_bundled_config(name: str) -> JobConfig:
    """Load and validate a config bundled with the library."""
    return JobConfig.from_json(json.dumps(load_bundled_json(name)))


def span_rate_config() -> JobConfig:
    """Return the default config: spans per second for each service, in 5-second windows."""
    return load_bundled_config("span_rate")


@contextmanager
def _collect_config_errors(flaws: list[ConfigError]) -> Iterator[None]:
    try:
        yield
    except ConfigError as error:
        flaws.append(error)


def _parse_document(text: str | None) -> dict:
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise ConfigError("not_json", str(error)) from error
    if not isinstance(document, dict):
        raise ConfigError("not_json", "the config is not a JSON object")
    return document


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _get_list(parent: dict, name: str) -> list:
    return parent[name] if isinstance(parent.get(name), list) else []


def _get_objects(parent: dict, name: str) -> list[dict]:
    return [item if isinstance(item, dict) else {} for item in _get_list(parent, name)]


def _parse_rollup_spec(document: dict) -> RollupSpec:
    """Build the rollup spec with positional column names; ``dbFields`` sets the stored names."""
    validate_window(document.get("windowSeconds"))
    fields = _get_objects(document, "fields")
    group_fields = [item for item in fields if item.get("type") == "grouping"]
    agg_fields = [item for item in fields if item.get("type") == "aggregating"]
    if not agg_fields:
        raise ConfigError("no_measure", "no field has the type 'aggregating'")
    if len(agg_fields) > 1:
        log.warning(
            "a config has %d aggregating fields; only the last is used", len(agg_fields)
        )

    measure_field = agg_fields[-1]
    spec = RollupSpec(
        window_seconds=document["windowSeconds"],
        measure=Measure(
            "measure", measure_field.get("path"), measure_field.get("aggregateMethod")
        ),
        groups=tuple(
            GroupField(f"group_{i}", item.get("path"))
            for i, item in enumerate(group_fields)
        ),
    )
    num_declared = len(_get_list(document, "dbFields"))
    num_expected = len(spec.row_columns)
    if num_declared != num_expected:
        raise ConfigError(
            "columns",
            f"dbFields has {num_declared} columns, but a row has {num_expected}",
        )
    return spec


def _table(db_fields: list[dict], db: dict, flaws: list[ConfigError]) -> TableSpec:
    """Build the table spec by applying each setting to defaults that suit any rollup."""
    declared_names = [str(column.get("field")) for column in db_fields]
    types = ["DateTime", *["String"] * (len(db_fields) - 2), "Int64"]
    defaults = (
        TableColumn(make_unique_name(f"column_{i}", declared_names), t)
        for i, t in enumerate(types)
    )
    table = TableSpec("rollup", tuple(defaults))
    for index, column in enumerate(db_fields):
        for override in ({"name": column.get("field")}, {"type": column.get("type")}):
            with _collect_config_errors(flaws):
                columns = list(table.columns)
                columns[index] = replace(columns[index], **override)
                table = replace(table, columns=tuple(columns))
    for expression in _get_list(db, "orderBy"):
        with _collect_config_errors(flaws):
            key = SortKey.parse(expression, table.column_kinds)
            table = replace(table, order_by=(*table.order_by, key))
    shards = db.get("shards", DEFAULT_CLUSTER_SHARDS) if db.get("cluster") else 1
    settings = {
        "name": db.get("table", table.name),
        "ttl_days": db.get("ttl"),
        "shards": shards,
    }
    for name, value in settings.items():
        with _collect_config_errors(flaws):
            table = replace(table, **{name: value})
    return table

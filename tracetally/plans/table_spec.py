"""Target table specification for a rollup: columns, sort order, TTL and shards."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from tracetally.plans.column_types import TIME, ColumnType, parse_column_type
from tracetally.plans.errors import ConfigError
from tracetally.plans.names import folder_name, make_unique_name
from tracetally.plans.rollup_spec import is_integer
from tracetally.plans.sort_keys import SortKey


def _validate_name(name: object) -> None:
    if not isinstance(name, str) or not name or not name.isprintable():
        raise ConfigError("table", f"{name!r} is not a name")


@dataclass(frozen=True)
class TableColumn:
    """A column's name and declared type."""

    name: str
    type: str

    def __post_init__(self) -> None:
        _validate_name(self.name)
        parse_column_type(self.type)

    @property
    def stored_as(self) -> ColumnType:
        return parse_column_type(self.type)


@dataclass(frozen=True)
class TableSpec:
    """A table partitioned by day on its first column. ``ttl_days=None`` retains all rows."""

    name: str
    columns: tuple[TableColumn, ...]
    order_by: tuple[SortKey, ...] = ()
    ttl_days: int | None = None
    shards: int = 1

    def __post_init__(self) -> None:
        _validate_name(self.name)
        is_time = [column.stored_as.kind == TIME for column in self.columns]
        if is_time[:1] != [True] or any(is_time[1:]):
            raise ConfigError(
                "table", "the first column, and no other, must hold the time"
            )
        if len({name.lower() for name in self.column_names}) < len(self.columns):
            raise ConfigError("table", "two columns have the same name")
        for key in self.order_by:
            key.in_spark_sql(self.column_kinds)
        if self.ttl_days is not None and (
            not is_integer(self.ttl_days) or self.ttl_days < 0
        ):
            raise ConfigError(
                "table", f"{self.ttl_days!r} is not a time to live in days"
            )
        if not is_integer(self.shards) or self.shards < 1:
            raise ConfigError("table", f"{self.shards!r} is not a number of shards")

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def column_kinds(self) -> dict[str, str]:
        return {column.name: column.stored_as.kind for column in self.columns}

    @property
    def time_column(self) -> str:
        return self.columns[0].name

    @property
    def day_column(self) -> str:
        """The partition column name: ``day``, suffixed if it collides with a declared column."""
        return make_unique_name("day", self.column_names)

    @property
    def folder_name(self) -> str:
        return folder_name(self.name)

    def to_json(self) -> str:
        """Serialize the spec to the JSON stored with the table."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Deserialize a spec written by :meth:`to_json`."""
        fields = json.loads(text)
        fields["columns"] = tuple(TableColumn(**column) for column in fields["columns"])
        fields["order_by"] = tuple(SortKey(*key.values()) for key in fields["order_by"])
        return cls(**fields)

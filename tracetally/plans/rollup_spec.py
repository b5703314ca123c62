"""Rollup specification: window, grouping fields and measure."""

from __future__ import annotations

from dataclasses import dataclass

from tracetally.plans.errors import ConfigError
from tracetally.plans.paths import JsonPath

# Supported aggregations. Note that "avg" is a per-second rate: the sum divided by the
# window duration, not by the record count.
AGGREGATION_METHODS = ("sum", "max", "min", "avg")

# Rollup defaults: how long a stream waits for out-of-order events, and the fixed UTC offset
# applied to output timestamps.
ALLOWED_LATENESS_SECONDS = 10
UTC_OFFSET_HOURS = 8
# Window duration of the span rate, and therefore of every stored rate.
RATE_WINDOW_SECONDS = 5


def is_integer(value: object) -> bool:
    """Return whether ``value`` is an ``int`` and not a ``bool``."""
    return isinstance(value, int) and not isinstance(value, bool)


def validate_window(window_seconds: object) -> None:
    """Raise :class:`ConfigError` unless the window duration is a positive integer."""
    if not is_integer(window_seconds) or window_seconds <= 0:
        raise ConfigError(
            "window", f"{window_seconds!r} is not a positive number of seconds"
        )


@dataclass(frozen=True)
class GroupField:
    """A grouping key read from ``path`` and output as column ``name``."""

    name: str
    path: str

    def __post_init__(self) -> None:
        JsonPath.parse(self.path)


@dataclass(frozen=True)
class Measure:
    """An output column that aggregates the integers at ``path``, or 1 per record if it is empty."""

    name: str
    path: str = ""
    method: str = "sum"

    def __post_init__(self) -> None:
        if self.method not in AGGREGATION_METHODS:
            raise ConfigError(
                "method",
                f"{self.method!r} is not one of {', '.join(AGGREGATION_METHODS)}",
            )
        if self.path != "":
            JsonPath.parse(self.path)


@dataclass(frozen=True)
class RollupSpec:
    """An aggregation of one measure by group over epoch-aligned, tumbling event-time windows.

    Output timestamps have second precision unless ``keeps_milliseconds`` is set. A sum that
    overflows 64 bits fails the job unless ``wide_sums`` is set, in which case the measure is
    computed as a decimal and checked against the target column type.
    """

    window_seconds: int
    measure: Measure
    groups: tuple[GroupField, ...] = ()
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS
    utc_offset_hours: int = UTC_OFFSET_HOURS
    keeps_milliseconds: bool = False
    wide_sums: bool = False

    def __post_init__(self) -> None:
        validate_window(self.window_seconds)
        if not is_integer(self.allowance_seconds) or self.allowance_seconds < 0:
            raise ConfigError(
                "clock", f"{self.allowance_seconds!r} is no allowance in seconds"
            )
        if not is_integer(self.utc_offset_hours) or abs(self.utc_offset_hours) > 18:
            raise ConfigError(
                "clock", f"{self.utc_offset_hours!r} is no offset from UTC in hours"
            )

    @property
    def group_names(self) -> list[str]:
        return [group.name for group in self.groups]

    @property
    def state_layout(self) -> str:
        """The settings streaming state depends on. Lateness and timestamp settings may change."""
        groups = [str(JsonPath.parse(group.path)) for group in self.groups]
        measure = JsonPath.parse(self.measure.path) if self.measure.path else 1
        return f"{self.measure.method} of {measure} by {groups} every {self.window_seconds} s"

    @property
    def row_columns(self) -> list[str]:
        """Output column names, in the order they map to the target table's columns."""
        return ["timestamp", *self.group_names, self.measure.name]

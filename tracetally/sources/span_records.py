"""Resolve config paths against the logical record of a decoded span, for example::

    {"service": "cart", "count": 2, "operation": "GET /cart", "kind": 2, "status_code": 0,
     "duration_ns": 1200000, "attributes": {"http.route": "/cart"}, "resource": {"host.name": "a"}}

The record is never serialised. Each path is resolved to a typed column, and only the message
fields that the paths reference are decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tracetally.functions.attributes import (
    SERVICE_KEY,
    get_last_entry,
    coalesce_unknown,
)
from tracetally.functions.integers import divide_toward_zero, parse_integer
from tracetally.plans.errors import ConfigError
from tracetally.plans.paths import JsonPath
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS, RollupSpec
from tracetally.sources.messages import decode
from tracetally.sources.otlp import SPAN_FIELDS, Projection, explode_spans
from tracetally.sources.rejection import REJECTED_COLUMN

# Value of the "count" field in every span record.
SPAN_WEIGHT = 2


def span_rate(
    span_count: Column, window_seconds: Column | int = RATE_WINDOW_SECONDS
) -> Column:
    """Return a window's weighted span count per second, truncated to an integer."""
    return divide_toward_zero(span_count * SPAN_WEIGHT, window_seconds)


class SpanRecordReader:
    """Extracts a rollup's group and measure columns from spans.

    Unsupported paths raise ``ConfigError``. A missing group attribute defaults to '_unknown'.
    The measure is null if the span has no integer at the measure path.
    """

    def __init__(self, spec: RollupSpec):
        self._span_fields = {"start_time_unix_nano"}
        self._attribute_keys = {SERVICE_KEY}
        self._resource_labels: dict[str, str] = {}
        self._columns = [
            self._resolve(group.path).text.alias(group.name) for group in spec.groups
        ]
        measure = (
            self._resolve(spec.measure.path).number if spec.measure.path else lit(1)
        )
        if measure is None:
            raise ConfigError(
                "path", f"a span's record has no integer at {spec.measure.path}"
            )
        self._columns.append(measure.cast("long").alias(spec.measure.name))

    @property
    def projection(self) -> Projection:
        """The span fields and attribute keys that the rollup reads."""
        fields = tuple(name for name in SPAN_FIELDS if name in self._span_fields)
        return Projection(fields, tuple(sorted(self._attribute_keys)))

    def of_batches(
        self, batches_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Explode to one row per span with ``keep_cols``, ``start_ns``, groups and measure."""
        spans_df = explode_spans(batches_df, keep_cols, self._resource_labels)
        return spans_df.select(*keep_cols, "start_ns", *self._columns)

    def of_messages(
        self, messages_df: DataFrame, encoding: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Decode and apply :meth:`of_batches`; an invalid message yields a ``rejected`` row."""
        return self.of_batches(
            decode(messages_df, encoding, self.projection),
            [*keep_cols, REJECTED_COLUMN],
        )

    def _resolve(self, path: str) -> _RecordField:
        """Resolve ``path`` to a record field and add its source fields to the projection."""
        match JsonPath.parse(path).steps:
            case ("service",):
                return _RecordField(col("service"))
            case ("count",):
                return _RecordField.integer(lit(SPAN_WEIGHT))
            case ("operation",):
                return _RecordField(coalesce(self._span_field("name"), lit("")))
            case ("kind",):
                return _RecordField.integer(zeroifnull(self._span_field("kind")))
            case ("status_code",):
                return _RecordField.integer(
                    zeroifnull(self._span_field("status")["code"])
                )
            case ("duration_ns",):
                start = col("start_ns")
                end = self._span_field("end_time_unix_nano")
                return _RecordField.integer(
                    when((start > 0) & (start <= end), end - start)
                )
            case ("attributes", str(key)):
                self._attribute_keys.add(key)
                return _RecordField.attribute(
                    get_last_entry(self._span_field("attributes"), key)["value"]
                )
            case ("resource", str(key)):
                col_name = f"_resource_{len(self._resource_labels)}"
                self._attribute_keys.add(key)
                self._resource_labels[col_name] = key
                return _RecordField(col(col_name))
        raise ConfigError("path", f"a span's record has nothing at {path}")

    def _span_field(self, name: str) -> Column:
        self._span_fields.add(name)
        return col("span")[name]


@dataclass(frozen=True)
class _RecordField:
    """A record field as a string grouping key and, where supported, as an integer measure."""

    text: Column
    number: Column | None = None

    @classmethod
    def integer(cls, value: Column) -> _RecordField:
        return cls(coalesce_unknown(value.cast("string")), value)

    @classmethod
    def attribute(cls, value: Column) -> _RecordField:
        string_cols = (
            value[kind].cast("string")
            for kind in ("string_value", "int_value", "bool_value")
        )
        int_col = coalesce(value["int_value"], parse_integer(value["string_value"]))
        return cls(coalesce_unknown(coalesce(*string_cols)), int_col)

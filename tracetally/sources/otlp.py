"""The nested schema of OpenTelemetry trace messages, and helpers to flatten it to one row per span.

Protobuf payloads, JSON payloads and landed nested columns all become a ``resource_spans`` column
with this schema, so all processing after decoding is shared between the encodings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    flatten,
    lit,
    lower,
    posexplode_outer,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracetally.functions.attributes import SERVICE_KEY, get_resource_label
from tracetally.functions.clock import from_epoch_ms, ns_to_ms
from tracetally.sources.rejection import REJECTED_COLUMN, is_rejected


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ATTRIBUTES_SCHEMA = ArrayType(
    struct_of(
        key=StringType(),
        value=struct_of(
            string_value=StringType(),
            int_value=LongType(),
            bool_value=BooleanType(),
            double_value=DoubleType(),
        ),
    )
)
SPAN_FIELDS = {
    "trace_id": StringType(),
    "span_id": StringType(),
    "parent_span_id": StringType(),
    "name": StringType(),
    "kind": IntegerType(),
    "start_time_unix_nano": LongType(),
    "end_time_unix_nano": LongType(),
    "attributes": _ATTRIBUTES_SCHEMA,
    "status": struct_of(code=IntegerType()),
}
# These fields are only read from protobuf messages.
_LINK_FIELDS = {
    "links": ArrayType(struct_of(trace_id=StringType(), span_id=StringType()))
}


@dataclass(frozen=True)
class Projection:
    """The message fields that a job reads.

    Spark cannot prune columns inside a Python decoder or through nested ``explode`` calls, so
    readers take a projection and do the pruning themselves. A reader may return extra fields.
    """

    span_fields: tuple[str, ...]
    attribute_keys: tuple[str, ...] = (SERVICE_KEY,)
    scope_name: bool = False

    @property
    def data_type(self) -> ArrayType:
        """The type of the ``resource_spans`` column."""
        field_types = SPAN_FIELDS | _LINK_FIELDS
        spans = ArrayType(
            struct_of(**{name: field_types[name] for name in self.span_fields})
        )
        scope = {"scope": struct_of(name=StringType())} if self.scope_name else {}
        return ArrayType(
            struct_of(
                resource=struct_of(attributes=_ATTRIBUTES_SCHEMA),
                scope_spans=ArrayType(struct_of(**scope, spans=spans)),
            )
        )


START_TIME_PROJECTION = Projection(("start_time_unix_nano",))
SPAN_KEY_PROJECTION = Projection(("trace_id", "span_id", "start_time_unix_nano"))
SPAN_LINKS_PROJECTION = Projection(
    (*SPAN_KEY_PROJECTION.span_fields, "end_time_unix_nano", "links")
)
SPAN_TABLE_PROJECTION = Projection(
    tuple(name for name in SPAN_FIELDS if name != "attributes")
)
FULL_PROJECTION = Projection(tuple(SPAN_FIELDS), scope_name=True)


def get_service_name(resource: Column) -> Column:
    """Return the service name of a ``resource_spans`` element."""
    return get_resource_label(resource["resource"]["attributes"], SERVICE_KEY)


def spans_of(resource: Column) -> Column:
    """Return the non-null spans of a ``resource_spans`` element across all scopes, in order."""
    spans = array_compact(flatten(array_compact(resource["scope_spans"]["spans"])))
    return coalesce(spans, array())


def start_of(span: Column) -> Column:
    """Return a span's start time in epoch nanoseconds, or 0 if unset."""
    return coalesce(span["start_time_unix_nano"], lit(0))


def explode_spans(
    df: DataFrame,
    keep_cols: Sequence[str] = (),
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode decoded messages to one row per span.

    The result has ``keep_cols``, ``service``, ``span``, ``start_ns`` and ``event_ms``.
    ``labels`` maps additional column names to resource attribute keys. They are looked up once per
    resource, before its spans are exploded. If ``keep_cols`` includes ``rejected``, each rejected
    message passes through as one row with a null span.
    """
    keys = {"service": SERVICE_KEY, **(labels or {})}
    attributes = col("entry.resource.attributes")
    return _with_start_time(
        df.select(*keep_cols, explode_outer("resource_spans").alias("entry"))
        .withColumns(
            {name: get_resource_label(attributes, key) for name, key in keys.items()}
        )
        .select(*keep_cols, *keys, explode_outer("entry.scope_spans").alias("scope"))
        .select(*keep_cols, *keys, explode_outer("scope.spans").alias("span"))
    )


def explode_spans_with_valid_start(
    df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`explode_spans`, but drop spans whose start time is unset or negative."""
    return explode_spans(df, keep_cols).filter(col("start_ns") > 0)


def span_key_columns() -> list[Column]:
    """Return an exploded span's deduplication key: service, IDs ('' if unset) and start time."""
    ids = (
        coalesce(f"span.{name}", lit("")).alias(name)
        for name in ("trace_id", "span_id")
    )
    return [col("service"), *ids, col("start_ns")]


def explode_spans_with_index(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Like :func:`explode_spans`, but add a zero-based ``span_index`` within each message."""
    resources = transform(
        "resource_spans",
        lambda entry: struct(
            get_service_name(entry).alias("service"), spans_of(entry).alias("spans")
        ),
    )
    service_spans = transform(
        resources,
        lambda resource: transform(
            resource["spans"],
            lambda span: struct(
                resource["service"].alias("service"), span.alias("span")
            ),
        ),
    )
    indexed = posexplode_outer(flatten(service_spans)).alias("span_index", "tagged")
    return _with_start_time(
        df.select(*keep_cols, indexed).select(
            *keep_cols, "span_index", "tagged.service", "tagged.span"
        )
    )


def build_span_table(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Flatten decoded messages into a span table. Unset strings default to '' and numbers to 0."""

    def get_field(path: str, default: str | int) -> Column:
        return coalesce(col(f"span.{path}"), lit(default))

    id_fields = ("trace_id", "span_id", "parent_span_id")
    return explode_spans_with_index(df, keep_cols).select(
        *keep_cols,
        "span_index",
        "service",
        *(lower(get_field(name, "")).alias(name) for name in id_fields),
        get_field("name", "").alias("operation"),
        get_field("kind", 0).alias("kind"),
        get_field("status.code", 0).alias("status_code"),
        "start_ns",
        get_field("end_time_unix_nano", 0).alias("end_ns"),
        from_epoch_ms("event_ms").alias("event_time"),
    )


def _with_start_time(df: DataFrame) -> DataFrame:
    should_keep = col("span").isNotNull()
    if REJECTED_COLUMN in df.columns:
        should_keep |= is_rejected()
    start_ns = start_of(col("span"))
    return df.filter(should_keep).withColumns(
        {"start_ns": start_ns, "event_ms": ns_to_ms(start_ns)}
    )

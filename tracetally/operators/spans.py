"""Helpers to filter, normalize and deduplicate the flat span table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from tracetally.functions.attributes import UNKNOWN
from tracetally.functions.clock import ns_to_ms

# OpenTelemetry enum values for the SERVER span kind and the ERROR status code.
KIND_SERVER = 2
STATUS_ERROR = 2


def is_error() -> Column:
    """Return whether the span failed. A null status is not an error."""
    return col("status_code").eqNullSafe(STATUS_ERROR)


def has_ids() -> Column:
    """Return whether both ``trace_id`` and ``span_id`` are non-null."""
    return col("trace_id").isNotNull() & col("span_id").isNotNull()


def has_duration() -> Column:
    """Return whether the span has a positive start time and a non-negative duration."""
    return (col("start_ns") > 0) & (col("start_ns") <= col("end_ns"))


def labelled(spans: DataFrame) -> DataFrame:
    """Fill null services with '_unknown' and null operations with ''; set empty parent IDs to null."""
    normalized = {
        "service": coalesce("service", lit(UNKNOWN)),
        "operation": coalesce("operation", lit("")),
        "parent_span_id": when(col("parent_span_id") != "", col("parent_span_id")),
    }
    return spans.withColumns(
        {name: normalized[name] for name in spans.columns if name in normalized}
    )


def started(spans: DataFrame) -> DataFrame:
    """Return normalized spans with a positive start time, adding that time as ``event_ms``."""
    return (
        labelled(spans)
        .filter(col("start_ns") > 0)
        .withColumn("event_ms", ns_to_ms("start_ns"))
    )


def filter_timed_spans(spans: DataFrame) -> DataFrame:
    """Return the :func:`started` spans with a non-negative duration, adding ``duration_ns``."""
    duration = col("end_ns") - col("start_ns")
    return started(spans).filter(has_duration()).withColumn("duration_ns", duration)


def deduplicate_spans(spans: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate spans, keeping the IDs and ``columns`` of the row with the lowest ``row_id``.

    Rows missing either ID are dropped. Each task deduplicates before the shuffle, so even a span
    with millions of duplicates does not cause skew.
    """
    window = Window.partitionBy("trace_id", "span_id").orderBy("row_id")
    ranked = spans.filter(has_ids()).withColumn("_copy", row_number().over(window))
    return ranked.filter(col("_copy") == 1).select("trace_id", "span_id", *columns)

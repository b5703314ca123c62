"""Per-trace summaries and per-operation self time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    stack,
    when,
)

from tracetally.operators.spans import has_duration, is_error, filter_timed_spans
from tracetally.operators.traces import SpanHierarchy, apply_per_trace
from tracetally.sources.tables import read_table


def summarise_traces(spans: DataFrame) -> DataFrame:
    """Return one row per trace with its size, errors, completeness, root service and duration."""
    is_root = col("parent_span_id").isNull()

    def summarise(trace_spans: DataFrame, hierarchy: SpanHierarchy) -> DataFrame:
        per_service = (
            hierarchy.with_parent(trace_spans, "row_id")
            .groupBy("trace_id", "service")
            .agg(
                count("*").alias("spans"),
                count_if(is_error()).alias("errors"),
                count_if(is_root).alias("roots"),
                count_if(~is_root & col("parent").isNull()).alias("orphans"),
                F.min(when(is_root, col("row_id"))).alias("first_root"),
                F.min(when(has_duration(), col("start_ns"))).alias("start_ns"),
                F.max(when(has_duration(), col("end_ns"))).alias("end_ns"),
            )
        )
        return per_service.groupBy("trace_id").agg(
            F.sum("spans").alias("span_count"),
            count("*").alias("services"),
            *(F.sum(name).alias(name) for name in ("errors", "roots", "orphans")),
            min_by("service", "first_root").alias("root_service"),
            F.min("start_ns").alias("first_start_ns"),
            (F.max("end_ns") - F.min("start_ns")).alias("duration_ns"),
        )

    return apply_per_trace(
        spans, ["row_id", "service", "status_code", "start_ns", "end_ns"], summarise
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spans by trace: size, root service, duration, errors and completeness."""
    return summarise_traces(read_table(spark, data_dir, "spans"))


def compute_self_times(spans: DataFrame) -> DataFrame:
    """Compute total duration and self time (not covered by children) per service and operation.

    In start-time order, each child accounts for the part of its overlap with the parent that
    falls after all earlier siblings have ended. These intervals are disjoint, so they can be
    subtracted independently without collecting children per parent.
    """
    columns = ["service", "operation", "start_ns", "end_ns"]
    sum_columns = ["span_count", "total_ns", "self_ns"]
    zero = lit(0).cast("long")

    def compute_contributions(
        trace_spans: DataFrame, hierarchy: SpanHierarchy
    ) -> DataFrame:
        timed_spans = filter_timed_spans(trace_spans).withColumn(
            "parent_span_id", nullif("parent_span_id", "span_id")
        )
        spans_with_parent = hierarchy.with_parent(
            hierarchy.with_sibling_end(timed_spans.drop("event_ms")), *columns
        )
        overlap_start_ns = greatest("start_ns", "parent.start_ns", "sibling_end_ns")
        overlap_ns = greatest(least("end_ns", "parent.end_ns") - overlap_start_ns, zero)
        span_contribution = (
            "service",
            "operation",
            zero + 1,
            "duration_ns",
            "duration_ns",
        )
        parent_adjustment = (
            "parent.service",
            "parent.operation",
            zero,
            zero,
            -overlap_ns,
        )
        contributions = stack(lit(2), *span_contribution, *parent_adjustment)
        return spans_with_parent.select(
            contributions.alias("service", "operation", *sum_columns)
        )

    return (
        apply_per_trace(spans, columns, compute_contributions)
        .filter(col("service").isNotNull())
        .groupBy("service", "operation")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operation's self time: its duration minus the time covered by child spans."""
    return compute_self_times(read_table(spark, data_dir, "spans"))

"""Span ancestry, critical paths and error propagation in traces of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    max_by,
    struct,
    when,
)

from tracetally.operators.spans import is_error, filter_timed_spans
from tracetally.operators.traces import SpanHierarchy, apply_per_trace
from tracetally.sources.tables import read_table


def resolve_span_ancestry(spans: DataFrame) -> DataFrame:
    """Return each span's depth, topmost ancestor and state (rooted, orphaned or cyclic)."""
    state = (
        when(col("top").isNull(), "cyclic")
        .when(col("top.parent_span_id").isNull(), "rooted")
        .otherwise("orphaned")
    )

    def resolve_ancestry(trace_spans: DataFrame, hierarchy: SpanHierarchy) -> DataFrame:
        return hierarchy.with_top(
            trace_spans, "span_id", "parent_span_id", "service"
        ).select(
            "trace_id",
            "span_id",
            state.alias("state"),
            "depth",
            col("top.span_id").alias("top_span_id"),
            col("top.service").alias("top_service"),
        )

    return apply_per_trace(spans, ["service"], resolve_ancestry)


def span_depth_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's depth and the service where its request originated."""
    return resolve_span_ancestry(read_table(spark, data_dir, "spans"))


def find_critical_paths(spans: DataFrame) -> DataFrame:
    """Return the spans on each root's critical path, following the last-finishing children.

    Only the last span to finish is kept from each set of siblings. A remaining span is on a
    critical path if and only if it is still connected to a root.
    """
    is_root = col("parent_span_id").isNull()
    finish_order = struct("end_ns", bitwise_not("row_id"))

    def extract_paths(trace_spans: DataFrame, hierarchy: SpanHierarchy) -> DataFrame:
        last_finishing_spans = (
            filter_timed_spans(trace_spans)
            .groupBy("trace_id", "parent_span_id", when(is_root, col("span_id")))
            .agg(
                max_by(struct("span_id", "service", "duration_ns"), finish_order).alias(
                    "last"
                )
            )
            .select("trace_id", "parent_span_id", "last.*")
        )
        return (
            hierarchy.with_top(last_finishing_spans, "span_id", "parent_span_id")
            .filter(col("top").isNotNull() & col("top.parent_span_id").isNull())
            .select(
                "trace_id",
                "span_id",
                col("top.span_id").alias("root_span_id"),
                col("depth").alias("step"),
                "service",
                "duration_ns",
            )
        )

    return apply_per_trace(
        spans, ["row_id", "service", "start_ns", "end_ns"], extract_paths
    )


def trace_critical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each root's critical path: the last-finishing spans that drive request latency."""
    return find_critical_paths(read_table(spark, data_dir, "spans"))


def count_error_origins(spans: DataFrame) -> DataFrame:
    """Count contiguous chains of error spans by their deepest and topmost spans' services."""

    def find_origins(trace_spans: DataFrame, hierarchy: SpanHierarchy) -> DataFrame:
        errors = trace_spans.filter(is_error()).drop("status_code")
        errors_with_ancestor = hierarchy.with_top(errors, "parent_span_id", "service")
        return errors_with_ancestor.filter(col("is_leaf") & col("top").isNotNull())

    return (
        apply_per_trace(spans, ["service", "status_code"], find_origins)
        .groupBy(
            col("service").alias("origin_service"),
            col("top.service").alias("surface_service"),
        )
        .agg(
            count("*").alias("origins"),
            count_if(col("top.parent_span_id").isNull()).alias("reached_root"),
            F.max("depth").alias("max_steps"),
        )
    )


def error_origin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute errors to the service where they originated and the one where they surfaced."""
    return count_error_origins(read_table(spark, data_dir, "spans"))

"""Service dependency graph derived from cross-service calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tracetally.functions.clock import MINUTE
from tracetally.operators.reachability import shortest_path_lengths
from tracetally.operators.rollup import tumble
from tracetally.operators.spans import has_duration, is_error, started
from tracetally.operators.traces import SpanHierarchy, apply_per_trace
from tracetally.sources.tables import read_table


def find_calls(spans: DataFrame, *columns: str) -> DataFrame:
    """Return ``caller``, ``callee`` and ``columns`` for spans with a parent in another service."""

    def extract_calls(trace_spans: DataFrame, hierarchy: SpanHierarchy) -> DataFrame:
        caller = col("parent.service")
        callee = col("service")
        cross_service_spans = hierarchy.with_parent(trace_spans, "service").filter(
            caller != callee
        )
        return cross_service_spans.select(
            caller.alias("caller"), callee.alias("callee"), *columns
        )

    return apply_per_trace(spans, ["service", *columns], extract_calls)


def count_calls(spans: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute the call count, error count and maximum duration per caller, callee and window."""
    return tumble(
        started(find_calls(spans, "status_code", "start_ns", "end_ns")),
        window_seconds,
        ["caller", "callee"],
        count("*").alias("calls"),
        count_if(is_error()).alias("errors"),
        F.max(when(has_duration(), col("end_ns") - col("start_ns"))).alias("max_ns"),
    )


def service_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cross-service calls into five-minute windows."""
    return count_calls(read_table(spark, data_dir, "spans"))


def find_dependents(spans: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependents with the minimum hop count."""
    path_lengths = shortest_path_lengths(find_calls(spans).toDF("source", "target"))
    return path_lengths.select("target", "source", "hops").toDF(
        "service", "dependent", "hops"
    )


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services that depend on each service, directly or transitively."""
    return find_dependents(read_table(spark, data_dir, "spans"))

"""Rollups over the flattened span table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from tracetally.functions.clock import DAY, HOUR, MINUTE, from_epoch_ms
from tracetally.functions.integers import floor_to
from tracetally.operators.rollup import first_seen, rollup, tumble
from tracetally.operators.spans import started, filter_timed_spans
from tracetally.plans.rollup_spec import (
    RATE_WINDOW_SECONDS,
    GroupField,
    Measure,
    RollupSpec,
)
from tracetally.sinks.partitioned import write_partitioned
from tracetally.sources.span_records import span_rate
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder

WINDOW_SIZES_SECONDS = (RATE_WINDOW_SECONDS, MINUTE, HOUR, DAY)


def window_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum span duration per service and five-minute window."""
    spec = RollupSpec(
        5 * MINUTE,
        Measure("max_duration_ns", "$.duration_ns", "max"),
        (GroupField("service", "$.service"),),
    )
    spans = filter_timed_spans(read_table(spark, data_dir, "spans"))
    return rollup(spans.withColumnRenamed("duration_ns", spec.measure.name), spec)


def window_no_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span rate across all services in 5-second windows."""
    return tumble(
        started(read_table(spark, data_dir, "spans")),
        RATE_WINDOW_SECONDS,
        [],
        first_seen(),
        count("*").alias("span_count"),
        span_rate(count("*")).alias("count"),
    )


def zoom_levels(
    spans: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES_SECONDS
) -> DataFrame:
    """Compute each service's span count and rate at multiple window sizes.

    Spans are scanned once. Every resolution is aggregated from the exact counts at the smallest
    window size, which must evenly divide the others.
    """
    min_window_size = min(window_sizes)
    if any(window_size % min_window_size for window_size in window_sizes):
        raise ValueError(
            f"{min_window_size} seconds do not divide all of {window_sizes}"
        )
    min_event_ms = F.min("event_ms").alias("event_ms")
    span_count = count("*").alias("spans")
    window_size = col("window_seconds")
    return (
        tumble(started(spans), min_window_size, ["service"], min_event_ms, span_count)
        .withColumn("window_seconds", explode(lit(list(window_sizes))))
        .groupBy(
            window_size,
            floor_to("event_ms", window_size.cast("long") * 1000).alias("start_ms"),
            "service",
        )
        .agg(first_seen(), F.sum("spans").alias("span_count"))
        .select(
            window_size,
            from_epoch_ms("start_ms").alias("window_start"),
            "service",
            "timestamp",
            "span_count",
            span_rate(col("span_count"), window_size).alias("count"),
        )
    )


def window_multi_resolution(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write the per-service rollup at four window sizes, one per dashboard resolution.

    A single write populates four tables, ``window_seconds=<size>``, each partitioned by day.
    """
    rollups = zoom_levels(read_table(spark, data_dir, "spans"))
    stored_rollups = write_partitioned(
        rollups.withColumn("day", col("timestamp").cast("date")),
        resolve_job_folder(spark, "zoom_levels", work_dir),
        partition_by=["window_seconds", "day"],
        sort_by=["service", desc("timestamp")],
    )
    return stored_rollups.drop("day")

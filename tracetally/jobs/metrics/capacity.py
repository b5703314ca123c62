"""Capacity planning metrics: service concurrency and projected rollup cardinality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    posexplode,
    reverse,
    size,
    struct,
    when,
)

from tracetally.functions.clock import HOUR, MINUTE, NS_PER_MS, from_epoch_ms, ns_to_ms
from tracetally.functions.integers import floor_to
from tracetally.operators.skew import SkewedGroups
from tracetally.operators.spans import deduplicate_spans, started
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.sources.tables import read_table


def compute_peak_concurrency(spans: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute peak concurrent spans per service for each window in which a span starts.

    Uses a sweep line: starts count +1 and ends -1, so the running sum is the number of open spans.
    Each service-minute is swept independently and reduced to one row with its net change and local
    peak. Local peaks are then offset by the spans still open from earlier minutes. Only skewed
    minutes, too large for one task, are pre-aggregated by timestamp and swept per millisecond.
    """
    slice_ns = math.gcd(window_seconds, MINUTE) * 1000 * NS_PER_MS
    events = _to_start_end_events(
        deduplicate_spans(spans, "service", "start_ns", "end_ns"), slice_ns
    )
    skewed_slices = SkewedGroups(
        _to_start_end_events(spans, slice_ns), ["service", "slice"]
    )
    steps = _with_peak(skewed_slices.outside(events).drop("slice"))
    if skewed_slices:
        timestamp_totals = (
            skewed_slices.inside(events)
            .groupBy("service", "at_ns")
            .agg(*_step_aggregates())
        )
        steps = steps.unionByName(
            _merge_sweep_steps(_with_peak(timestamp_totals), NS_PER_MS)
        )
    windows = _merge_sweep_steps(
        _merge_sweep_steps(steps, slice_ns),
        window_seconds * 1000 * NS_PER_MS,
        carry_over=True,
    )
    return windows.filter(col("started") > 0).select(
        from_epoch_ms(ns_to_ms("at_ns")).alias("window_start"),
        "service",
        "started",
        col("peak.open").alias("peak"),
        (-col("peak.earliness")).alias("peak_at_ns"),
    )


def _to_start_end_events(spans: DataFrame, slice_ns: int) -> DataFrame:
    positive_duration_spans = started(spans).filter(col("start_ns") < col("end_ns"))
    events = expr(
        "stack(2, start_ns, 1L, 1L, end_ns, 0L, -1L) AS (at_ns, started, net)"
    )
    return positive_duration_spans.select("service", events).withColumn(
        "slice", floor_to("at_ns", slice_ns)
    )


def _step_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("started", "net")]


def _with_peak(steps: DataFrame) -> DataFrame:
    peak = struct(col("net").alias("open"), (-col("at_ns")).alias("earliness"))
    return steps.withColumn("peak", when(col("started") > 0, peak))


def _merge_sweep_steps(
    steps: DataFrame, bucket_ns: int, carry_over: bool = False
) -> DataFrame:
    """Merge sweep steps into one per time bucket. At equal timestamps, ends sort before starts.

    Each peak is relative to the start of its bucket. With ``carry_over``, it also includes the
    spans still open from earlier buckets.
    """
    partition_keys = ["service"] if carry_over else ["service", "stretch"]
    sweep_window = Window.partitionBy(*partition_keys).orderBy("at_ns", "net")
    preceding_net = F.sum("net").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("net")
    return (
        steps.withColumn("stretch", floor_to("at_ns", bucket_ns))
        .withColumn("raised", col("peak.open") + preceding_net)
        .groupBy("service", "stretch")
        .agg(
            *_step_aggregates(),
            F.max(col("peak").withField("open", col("raised"))).alias("peak"),
        )
        .withColumnRenamed("stretch", "at_ns")
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent spans per service and hour."""
    return compute_peak_concurrency(read_table(spark, data_dir, "spans"))


def compute_attribute_cardinality(
    spans: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Count the values, groups and rollup rows that grouping by each attribute key would produce.

    Each aggregation counts the rows of the previous one, so all distinct counts are exact and
    only the first shuffle is large.
    """
    keys = col("attributes.key")
    last_position = size(keys) - array_position(reverse(keys), col("entry.key"))
    spans_sum = F.sum("spans").alias("spans")
    return (
        started(spans)
        .select("*", posexplode("attributes").alias("position", "entry"))
        .filter((col("position") == last_position) & col("entry.value").isNotNull())
        .groupBy(
            "entry.key",
            "entry.value",
            "service",
            floor_to("event_ms", window_seconds * 1000),
        )
        .agg(count("*").alias("spans"))
        .groupBy("key", "value", "service")
        .agg(spans_sum, count("*").alias("rows"))
        .groupBy("key", "value")
        .agg(spans_sum, F.sum("rows").alias("rows"), count("*").alias("groups"))
        .groupBy(col("key").alias("attribute_key"))
        .agg(
            F.sum("spans").alias("span_count"),
            count("*").alias("distinct_values"),
            F.sum("groups").alias("group_count"),
            F.sum("rows").alias("rollup_rows"),
            F.max("spans").alias("top_value_count"),
        )
    )


def group_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many groups and rollup rows each span attribute would produce as a group field."""
    return compute_attribute_cardinality(read_table(spark, data_dir, "spans"))

"""Estimates from mergeable sketches. Each task shuffles one bounded-size sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from tracetally.functions.attributes import get_last_entry
from tracetally.functions.clock import DAY, HOUR, bucket_start
from tracetally.operators.rollup import tumble
from tracetally.operators.spans import started, filter_timed_spans
from tracetally.sinks.partitioned import write_partitioned_by_day
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder

# KLL sketches of this size have a rank error below 0.2% with 99% confidence.
QUANTILE_SKETCH_SIZE = 1600
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with this many counters has an error below 0.1% of the total row count.
MAX_TRACKED_TENANTS = 4096


def estimate_duration_quantiles(
    spans: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    window_seconds: int = HOUR,
) -> DataFrame:
    """Estimate latency percentiles per service and window. Each is an observed duration."""
    sketch = kll_sketch_agg_bigint("duration_ns", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    count = F.count("*").alias("span_count")
    windows = tumble(
        filter_timed_spans(spans),
        window_seconds,
        ["service"],
        count,
        quantiles.alias("quantiles"),
    )
    percentile_cols = {
        f"p{p}_ns": col("quantiles")[i] for i, p in enumerate(percentiles)
    }
    return windows.withColumns(percentile_cols).drop("quantiles")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per service and hour in bounded memory per group."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "spans"))


def build_hourly_trace_sketches(spans: DataFrame) -> DataFrame:
    """Compute the span count and a HyperLogLog sketch of trace IDs per service and hour."""
    traced_spans = started(spans).filter(col("trace_id").isNotNull())
    # Hash the trace ID first because the sketch ignores empty values.
    sketch = hll_sketch_agg(xxhash64("trace_id"), DISTINCT_SKETCH_BITS).alias("sketch")
    return tumble(
        traced_spans, HOUR, ["service"], F.count("*").alias("span_count"), sketch
    )


def estimate_distinct_traces(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct traces per hour and per day using only the hourly sketches."""
    daily_sketches = (
        hourly_sketches.withColumn("day_start", bucket_start("window_start", DAY))
        .groupBy(col("day_start").alias("window_start"), "service")
        .agg(
            F.sum("span_count").alias("span_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    all_sketches = hourly_sketches.select(
        lit(HOUR).alias("window_seconds"), "*"
    ).unionByName(daily_sketches.withColumn("window_seconds", lit(DAY)))
    return all_sketches.withColumn("traces", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_distinct_traces(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write hourly trace sketches per service and estimate hourly and daily distinct counts."""
    sketches = build_hourly_trace_sketches(read_table(spark, data_dir, "spans"))
    folder = resolve_job_folder(spark, "sketches", work_dir)
    return estimate_distinct_traces(
        write_partitioned_by_day(sketches, folder, "window_start")
    )


def find_heavy_hitter_tenants(spans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tenants with at least ``min_share`` of a day's spans, possibly with some just below it.

    The reporting threshold is 75% of ``min_share`` so that sketch error causes no false negatives.
    """
    tenant = get_last_entry(col("attributes"), "tenant.id")["value"]
    tenant_spans = (
        started(spans).withColumn("tenant", tenant).filter(col("tenant").isNotNull())
    )
    report_threshold = min_share * 0.75
    num_candidates = int(1 / report_threshold) + 1
    max_items_tracked = max(MAX_TRACKED_TENANTS, 30 * num_candidates)
    top_k = call_function(
        "approx_top_k", "tenant", lit(num_candidates), lit(max_items_tracked)
    )
    return (
        tumble(
            tenant_spans, DAY, [], F.count("*").alias("day_total"), top_k.alias("top")
        )
        .select(
            col("window_start").cast("date").alias("day"),
            inline("top").alias("tenant", "estimate"),
            "day_total",
        )
        .filter(col("estimate") >= col("day_total") * report_threshold)
    )


def approx_heavy_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tenants that account for at least 1% of a day's spans, in bounded memory."""
    return find_heavy_hitter_tenants(read_table(spark, data_dir, "spans"))

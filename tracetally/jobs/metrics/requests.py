"""Request, error and latency metrics."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    row_number,
)

from tracetally.functions.clock import (
    HOUR,
    MINUTE,
    NS_PER_MS,
    to_epoch_ms,
    from_epoch_ms,
)
from tracetally.functions.integers import floor_to
from tracetally.operators.rollup import tumble
from tracetally.operators.spans import (
    KIND_SERVER,
    deduplicate_spans,
    is_error,
    started,
    filter_timed_spans,
)
from tracetally.sinks.partitioned import write_partitioned_by_day
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder

LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)
ERROR_BUDGET = Fraction(1, 100)
# At this burn rate, one hour consumes 2% of a 30-day error budget.
FAST_BURN_THRESHOLD = Fraction("14.4")


def red_metrics(spans: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute rate, errors and duration (RED) per service and operation over deduplicated spans."""
    deduplicated = deduplicate_spans(
        spans, "service", "operation", "status_code", "start_ns", "end_ns"
    )
    windows = tumble(
        filter_timed_spans(deduplicated),
        window_seconds,
        ["service", "operation"],
        count("*").alias("calls"),
        count_if(is_error()).alias("errors"),
        F.sum("duration_ns").alias("total_ns"),
        F.max("duration_ns").alias("max_ns"),
    )
    return windows.withColumn("mean_ms", col("total_ns") / col("calls") / NS_PER_MS)


def span_red_metrics(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write calls, errors and durations per service, operation and minute, partitioned by day."""
    return write_partitioned_by_day(
        red_metrics(read_table(spark, data_dir, "spans")),
        resolve_job_folder(spark, "red_metrics", work_dir),
        "window_start",
        sort_by=["service", "operation", desc("window_start")],
    )


def compute_latency_histogram(
    spans: DataFrame,
    bounds_ms: Sequence[int] = LATENCY_BOUNDS_MS,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Count spans per latency bucket, including empty buckets. Bounds are inclusive and ascending.

    The last bucket is unbounded. A single aggregation computes the cumulative count at each
    bound; per-bucket counts are the differences between consecutive cumulative counts.
    """
    bound_counts = [
        count_if(col("duration_ns") <= bound * NS_PER_MS) for bound in bounds_ms
    ]
    cumulative_counts = array(*bound_counts, count("*")).alias("running")
    previous_cumulative = coalesce(get("running", col("bucket") - 1), lit(0))
    return (
        tumble(
            filter_timed_spans(spans), window_seconds, ["service"], cumulative_counts
        )
        .select("*", posexplode("running").alias("bucket", "cumulative"))
        .select(
            "window_start",
            "service",
            "bucket",
            get(lit(list(bounds_ms)), "bucket").alias("upper_ms"),
            (col("cumulative") - previous_cumulative).alias("span_count"),
            "cumulative",
        )
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fixed-bucket histogram of span durations per service and hour."""
    return compute_latency_histogram(read_table(spark, data_dir, "spans"))


def find_slowest_spans(
    spans: DataFrame, top_n: int = 3, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return the ``top_n`` slowest spans per service and window.

    Spark pushes the limit down, so each task keeps only ``top_n`` rows per group for ranking.
    """
    window_start = from_epoch_ms(floor_to("event_ms", window_seconds * 1000))
    rank_window = Window.partitionBy("window_start", "service").orderBy(
        desc("duration_ns"), "row_id"
    )
    return (
        filter_timed_spans(
            deduplicate_spans(spans, "row_id", "service", "start_ns", "end_ns")
        )
        .withColumn("window_start", window_start)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "window_start", "service", "place", "trace_id", "span_id", "duration_ns"
        )
    )


def slowest_span_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest spans per service and window as exemplars for charts to link to."""
    return find_slowest_spans(read_table(spark, data_dir, "spans"))


def compute_burn_rates(
    spans: DataFrame,
    budget: Fraction = ERROR_BUDGET,
    threshold: Fraction = FAST_BURN_THRESHOLD,
) -> DataFrame:
    """Compute five-minute and one-hour error budget burn rates for server spans.

    ``alert`` requires both to exceed the threshold: the long window shows that the burn is
    significant, and the short window shows that it is ongoing.
    """
    short_window_seconds = 5 * MINUTE
    trailing_hour_window = (
        Window.partitionBy("service")
        .orderBy(to_epoch_ms(col("window_start")))
        .rangeBetween((short_window_seconds - HOUR) * 1000, 0)
    )
    max_error_rate = budget * threshold

    def burn_rate(errors: str, calls: str) -> Column:
        return col(errors) * budget.denominator / (col(calls) * budget.numerator)

    def exceeds_threshold(errors: str, calls: str) -> Column:
        return (
            col(errors) * max_error_rate.denominator
            > col(calls) * max_error_rate.numerator
        )

    server_spans = started(spans).filter(col("kind") == KIND_SERVER)
    count_exprs = count("*").alias("calls"), count_if(is_error()).alias("errors")
    return (
        tumble(server_spans, short_window_seconds, ["service"], *count_exprs)
        .withColumns(
            {
                f"hour_{name}": F.sum(name).over(trailing_hour_window)
                for name in ("calls", "errors")
            }
        )
        .withColumn("short_burn", burn_rate("errors", "calls"))
        .withColumn("long_burn", burn_rate("hour_errors", "hour_calls"))
        .withColumn(
            "alert",
            exceeds_threshold("errors", "calls")
            & exceeds_threshold("hour_errors", "hour_calls"),
        )
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows in which a service burns the error budget of its 99% SLO too fast."""
    return compute_burn_rates(read_table(spark, data_dir, "spans"))

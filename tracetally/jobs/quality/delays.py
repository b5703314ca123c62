"""Measure late-arriving data and how much of it a streaming rollup drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_divide,
    when,
)

from tracetally.functions.clock import to_epoch_us, ns_to_ms, window_end_ms
from tracetally.functions.integers import divide_toward_zero, sum_if
from tracetally.operators.ordered import with_preceding_max
from tracetally.plans.rollup_spec import ALLOWED_LATENESS_SECONDS, RATE_WINDOW_SECONDS
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import get_service_name, spans_of, start_of
from tracetally.sources.tables import read_table
from tracetally.storage import create_intermediate_folder, materialize

CANDIDATE_WATERMARK_DELAYS = (0, 5, 10, 30, 60, 300, 1800)


def compute_span_lateness(
    messages: DataFrame,
    encoding: str = PROTOBUF,
    window_seconds: int = RATE_WINDOW_SECONDS,
    watermark_delay_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return each span with its ``overdue_ms`` and the ``earlier`` span that set its watermark.

    ``overdue_ms`` is the watermark minus the span's window end; the span is late if it is >= 0.
    The watermark advances after every message here, giving an upper bound on what a stream drops.
    """
    folder = create_intermediate_folder(messages.sparkSession, "arrivals")
    arrivals = materialize(_event_times_per_message(messages, encoding), folder)
    latest_span_cols = ["event_ms", "arrival_us", "service"]
    watermark = col("earlier.event_ms") - watermark_delay_seconds * 1000
    return (
        with_preceding_max(arrivals, ["arrival_us", "message_id"], latest_span_cols)
        .select("earlier", inline("resources"))
        .select("earlier", "service", explode("times").alias("event_ms"))
        .withColumn("window_end", window_end_ms("event_ms", window_seconds))
        .withColumn("overdue_ms", watermark - col("window_end"))
    )


def _event_times_per_message(messages: DataFrame, encoding: str) -> DataFrame:
    """Return each message's ``resources`` and latest span in one row, so it sorts as a unit."""

    def extract_event_times(entry: Column) -> Column:
        starts = F.filter(transform(spans_of(entry), start_of), lambda start: start > 0)
        times = transform(starts, ns_to_ms)
        return struct(get_service_name(entry).alias("service"), times.alias("times"))

    def get_latest_event(resource: Column) -> Column:
        event_ms = array_max(resource["times"])
        return struct(event_ms.alias("event_ms"), resource["service"].alias("service"))

    arrival_us = to_epoch_us(col("appended_at")).alias("arrival_us")
    return (
        decode(messages.select(arrival_us, "message_id", "payload"), encoding)
        .withColumn("resources", transform("resource_spans", extract_event_times))
        .withColumn("newest", array_max(transform("resources", get_latest_event)))
        .select("arrival_us", "message_id", "resources", "newest.*")
    )


def count_late_spans(spans: DataFrame) -> DataFrame:
    """Count the late spans per service in the output of :func:`compute_span_lateness`."""
    overdue = col("overdue_ms")
    return (
        spans.groupBy(
            "service", when(overdue >= 0, col("window_end")).alias("late_window")
        )
        .agg(
            count("*").alias("spans"),
            F.max(when(overdue >= 0, overdue)).alias("worst_ms"),
        )
        .groupBy("service")
        .agg(
            F.sum("spans").alias("span_count"),
            sum_if(col("late_window").isNotNull(), "spans").alias("late_spans"),
            count("late_window").alias("late_windows"),
            F.max("worst_ms").alias("worst_ms"),
        )
    )


def late_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans per service that a 10-second watermark delay silently drops."""
    return count_late_spans(
        compute_span_lateness(read_table(spark, data_dir, "otlp_messages"))
    )


def attribute_late_spans(spans: DataFrame) -> DataFrame:
    """Count late spans from :func:`compute_span_lateness` by the service that set the watermark.

    ``by_fast_clock`` counts spans that are late only because of clock skew: the span that set the
    watermark reported a start after its own arrival. ``worst_lead_ms`` is the largest such skew.
    """
    clock_skew_ms = greatest(
        col("earlier.event_ms") - divide_toward_zero("earlier.arrival_us", 1000), lit(0)
    )
    return (
        spans.filter(col("overdue_ms") >= 0)
        .groupBy("earlier.service")
        .agg(
            count("*").alias("spans_made_late"),
            count_if(col("overdue_ms") < clock_skew_ms).alias("by_fast_clock"),
            F.max(clock_skew_ms).alias("worst_lead_ms"),
        )
    )


def fast_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services whose clocks run ahead, closing windows too early for all services."""
    return attribute_late_spans(
        compute_span_lateness(read_table(spark, data_dir, "otlp_messages"))
    )


def count_late_by_watermark_delay(
    records: DataFrame,
    watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
    window_seconds: int = RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Count the records that would be late under each watermark delay, given in seconds."""
    arrivals = (
        records.filter(col("event_ms") > 0)
        .groupBy(
            to_epoch_us(col("received_at")).alias("arrival"),
            window_end_ms("event_ms", window_seconds).alias("window_end"),
        )
        .agg(F.max("event_ms").alias("event_ms"), count("*").alias("records"))
    )
    arrivals = materialize(
        arrivals, create_intermediate_folder(records.sparkSession, "arrivals")
    )
    late_counts = [
        sum_if(col("behind_ms") >= delay * 1000, "records")
        for delay in watermark_delays
    ]
    # Break ties by window end so records that arrive together cannot make each other late.
    return (
        with_preceding_max(arrivals, ["arrival", "window_end"], ["event_ms"])
        .withColumn("behind_ms", col("earlier.event_ms") - col("window_end"))
        .agg(
            sum_if(lit(True), "records").alias("record_count"),
            map_from_arrays(lit(list(watermark_delays)), array(*late_counts)).alias(
                "late"
            ),
        )
        .select(
            "record_count", explode("late").alias("allowance_seconds", "late_records")
        )
        .withColumn("late_share", try_divide("late_records", "record_count"))
        .select("allowance_seconds", "record_count", "late_records", "late_share")
    )


def lateness_allowance_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each candidate watermark delay would drop."""
    return count_late_by_watermark_delay(read_table(spark, data_dir, "span_records"))

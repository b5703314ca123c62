"""Streaming jobs over trace messages: deduplicated and peak span rates.

``max_ahead_seconds`` drops spans that start more than that long after their message arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tracetally.functions.clock import MINUTE, ns_to_ms, to_utc_ntz
from tracetally.operators.rollup import first_seen, with_event_watermark
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import (
    SPAN_KEY_PROJECTION,
    START_TIME_PROJECTION,
    span_key_columns,
    explode_spans_with_valid_start,
)
from tracetally.sources.rejection import accepted
from tracetally.sources.span_records import span_rate
from tracetally.sources.tables import stream_table, trace_batch_schema
from tracetally.storage import resolve_job_folder
from tracetally.streaming.guard import drop_future_events
from tracetally.streaming.runner import LARGE_STATE_SETTINGS, process_backlog

_RATE_WINDOW = f"{RATE_WINDOW_SECONDS} seconds"


def _extract_watermarked_spans(
    batches: DataFrame, arrival_col: str, max_ahead_seconds: int | None
) -> DataFrame:
    spans = explode_spans_with_valid_start(batches, [arrival_col])
    return with_event_watermark(
        drop_future_events(spans, col("event_ms"), arrival_col, max_ahead_seconds)
    )


def compute_deduplicated_rates(
    batches: DataFrame, max_ahead_seconds: int | None = None
) -> DataFrame:
    """Compute the streaming span rate, deduplicating spans by service, IDs and start time.

    Deduplication uses an aggregation instead of ``dropDuplicates`` because it pre-aggregates in
    each task, so a heavily duplicated span does not skew one state partition. The window is part
    of the grouping key, so a span's state is evicted when its window closes.
    """
    return (
        _extract_watermarked_spans(batches, "appended_at", max_ahead_seconds)
        .groupBy(window("event_time", _RATE_WINDOW), *span_key_columns())
        .count()
        .select("window", "service", ns_to_ms("start_ns").alias("event_ms"))
        .groupBy("window", "service")
        .agg(first_seen(), span_rate(count("*")).alias("count"))
        .select("timestamp", "service", "count")
    )


def stream_deduplicated_rate(
    spark: SparkSession,
    data_dir: str,
    max_ahead_seconds: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Stream the per-service span rate, deduplicating spans from redelivered messages."""
    messages = stream_table(spark, data_dir, "otlp_messages").select(
        "appended_at", "payload"
    )
    batches = accepted(decode(messages, PROTOBUF, SPAN_KEY_PROJECTION))
    rates = compute_deduplicated_rates(batches, max_ahead_seconds)
    return process_backlog(
        rates,
        resolve_job_folder(spark, "deduplicated_rate", work_dir),
        LARGE_STATE_SETTINGS,
    )


def peak_rates(
    batches: DataFrame,
    window_seconds: int = MINUTE,
    max_ahead_seconds: int | None = None,
) -> DataFrame:
    """Aggregate streaming 5-second rates into their maximum and minimum over a longer window."""
    rate = span_rate(col("spans"))
    return (
        _extract_watermarked_spans(batches, "received_at", max_ahead_seconds)
        .groupBy(window("event_time", _RATE_WINDOW), "service")
        .agg(count("*").alias("spans"))
        .groupBy(window("window", f"{window_seconds} seconds"), "service")
        .agg(
            count("*").cast("int").alias("active_windows"),
            F.max(rate).alias("peak_rate"),
            F.min(rate).alias("least_rate"),
            F.sum("spans").alias("span_count"),
        )
        .select(to_utc_ntz("window.start").alias("window_start"), "*")
        .drop("window")
    )


def stream_peak_rate_cascade(
    spark: SparkSession,
    data_dir: str,
    max_ahead_seconds: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Stream the maximum and minimum 5-second rate per service and minute."""
    batches = stream_table(
        spark, data_dir, "trace_batches", trace_batch_schema(START_TIME_PROJECTION)
    )
    peaks = peak_rates(batches, max_ahead_seconds=max_ahead_seconds)
    return process_backlog(peaks, resolve_job_folder(spark, "peak_rates", work_dir))

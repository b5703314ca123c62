"""Streaming monitors over flattened spans. Each result is emitted once, when it is final.

Set ``max_ahead_seconds`` for any monitor that resumes from a checkpoint. Otherwise, one span with
a far-future timestamp advances the watermark and makes all spans in subsequent deliveries late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    session_window,
    unix_millis,
    window,
)

from tracetally.functions.clock import from_epoch_ms, ns_to_ms, to_utc_ntz
from tracetally.operators.rollup import with_event_watermark
from tracetally.operators.spans import is_error, started
from tracetally.sources.tables import stream_table
from tracetally.storage import resolve_job_folder
from tracetally.streaming.guard import drop_future_events
from tracetally.streaming.runner import LARGE_STATE_SETTINGS, process_backlog

# Merge sessions locally first; otherwise, all spans of a trace are shuffled to one task unmerged.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_MONITORED_COLUMNS = (
    "trace_id",
    "parent_span_id",
    "service",
    "status_code",
    "start_ns",
    "received_at",
)


def _spans(
    spark: SparkSession, data_dir: str, max_ahead_seconds: int | None
) -> DataFrame:
    spans = stream_table(spark, data_dir, "spans").select(*_MONITORED_COLUMNS)
    return drop_future_events(
        spans, ns_to_ms("start_ns"), "received_at", max_ahead_seconds
    )


def _count_per_minute(spans: DataFrame) -> DataFrame:
    """Pre-aggregate counts per minute so that spans are not replicated for each sliding window."""
    return (
        with_event_watermark(started(spans))
        .groupBy(window("event_time", "1 minute"), "service")
        .agg(count("*").alias("spans"), count_if(is_error()).alias("errors"))
    )


def compute_sliding_error_rates(spans: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute each service's error rate over the last ``window_minutes``, sliding every minute."""
    return (
        _count_per_minute(spans)
        .groupBy(window("window", f"{window_minutes} minutes", "1 minute"), "service")
        .agg(F.sum("spans").alias("span_count"), F.sum("errors").alias("errors"))
        .select(to_utc_ntz("window.start").alias("window_start"), "*")
        .withColumn("error_share", col("errors") / col("span_count"))
        .drop("window")
    )


def stream_sliding_error_share(
    spark: SparkSession,
    data_dir: str,
    max_ahead_seconds: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Stream each service's error rate over the last five minutes, refreshed every minute."""
    error_rates = compute_sliding_error_rates(
        _spans(spark, data_dir, max_ahead_seconds)
    )
    return process_backlog(
        error_rates, resolve_job_folder(spark, "error_shares", work_dir)
    )


def spike_alerts(
    spans: DataFrame, history_minutes: int = 10, factor: int = 3, least_spans: int = 10
) -> DataFrame:
    """Find minutes in which a service's span count exceeds ``factor`` times its trailing mean.

    Each sliding window covers one minute and its lookback period. It ends when that minute ends,
    so the alert is emitted without extra latency.
    """
    current_count = col("span_count")
    previous_count = col("previous_count")
    return (
        _count_per_minute(spans)
        .withColumn("minute_ms", unix_millis("window.start"))
        .groupBy(
            window("window", f"{history_minutes + 1} minutes", "1 minute"), "service"
        )
        .agg(
            F.max("minute_ms").alias("minute_ms"),
            max_by("spans", "minute_ms").alias("span_count"),
            F.sum("spans").alias("all_spans"),
        )
        .filter(col("minute_ms") + 60_000 == unix_millis("window.end"))
        .withColumn("previous_count", col("all_spans") - current_count)
        .filter(
            (current_count >= least_spans)
            & (current_count * history_minutes > factor * previous_count)
        )
        .select(
            from_epoch_ms("minute_ms").alias("window_start"),
            "service",
            current_count,
            previous_count,
        )
    )


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    max_ahead_seconds: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Emit an alert when a service's span count spikes above its recent baseline."""
    alerts = spike_alerts(_spans(spark, data_dir, max_ahead_seconds))
    return process_backlog(alerts, resolve_job_folder(spark, "spike_alerts", work_dir))


def trace_sessions(spans: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Sessionize traces with an inactivity gap of ``gap_seconds``. State holds only aggregates."""
    return (
        with_event_watermark(started(spans).filter(col("trace_id").isNotNull()))
        .groupBy("trace_id", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            from_epoch_ms(F.min("event_ms")).alias("first_start"),
            from_epoch_ms(F.max("event_ms")).alias("last_start"),
            count("*").alias("span_count"),
            count_if(is_error()).alias("errors"),
            count_if(col("parent_span_id").isNull()).alias("roots"),
        )
        .drop("session_window")
    )


def stream_trace_sessions(
    spark: SparkSession,
    data_dir: str,
    max_ahead_seconds: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Stream trace sessions, emitting each once no span in it has started for 30 seconds."""
    sessions = trace_sessions(_spans(spark, data_dir, max_ahead_seconds))
    folder = resolve_job_folder(spark, "trace_sessions", work_dir)
    return process_backlog(
        sessions, folder, LARGE_STATE_SETTINGS | LOCAL_SESSION_MERGE_CONF
    )

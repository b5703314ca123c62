"""Measure how much duplicate spans from exporter retries inflate the stored rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tracetally.functions.clock import ns_to_ms
from tracetally.operators.rollup import tumble
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import (
    SPAN_KEY_PROJECTION,
    span_key_columns,
    explode_spans_with_valid_start,
)
from tracetally.sources.span_records import span_rate
from tracetally.sources.tables import read_table


def compute_duplicate_inflation(
    batches: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Compute each service's duplicate span count, inflated window count and maximum excess rate.

    Use this to decide whether streaming deduplication is worth its state, which holds every span
    in an open window.
    """
    unique_spans = (
        explode_spans_with_valid_start(batches)
        .groupBy(*span_key_columns())
        .agg(count("*").alias("copies"))
    )
    windows = tumble(
        unique_spans.withColumn("event_ms", ns_to_ms("start_ns")),
        window_seconds,
        ["service"],
        F.sum("copies").alias("sent"),
        count("*").alias("different"),
    )
    sent_count = col("sent")
    distinct_count = col("different")
    excess_rate = span_rate(sent_count, window_seconds) - span_rate(
        distinct_count, window_seconds
    )
    return windows.groupBy("service").agg(
        F.sum(sent_count).alias("span_count"),
        F.sum(sent_count - distinct_count).alias("repeated_spans"),
        count("*").alias("windows"),
        count_if(excess_rate > 0).alias("inflated_windows"),
        F.max(excess_rate).alias("worst_excess"),
    )


def resent_span_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate spans inflate each service's rates."""
    messages = read_table(spark, data_dir, "otlp_messages").select("payload")
    return compute_duplicate_inflation(decode(messages, PROTOBUF, SPAN_KEY_PROJECTION))

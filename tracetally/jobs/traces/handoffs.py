"""Asynchronous producer-consumer handoffs between services, derived from span links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    inline,
    row_number,
    when,
    xxhash64,
)

from tracetally.functions.clock import MINUTE, ns_to_ms
from tracetally.operators.rollup import tumble
from tracetally.operators.skew import SkewedGroups
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import SPAN_LINKS_PROJECTION, explode_spans_with_index
from tracetally.sources.tables import read_table
from tracetally.storage import create_intermediate_folder, materialize

UNRESOLVED = "_unresolved"
_JOIN_KEYS = ["trace_id", "span_id"]


def linked_spans(messages: DataFrame) -> DataFrame:
    """Return deduplicated spans with their service, timestamps and distinct links.

    Keeps the first occurrence of each span and drops spans missing an ID or a valid start time.
    """
    batches = decode(
        messages.select("message_id", "payload"), PROTOBUF, SPAN_LINKS_PROJECTION
    )
    spans = explode_spans_with_index(batches, ["message_id"]).select(
        "message_id",
        "span_index",
        *(f"span.{name}" for name in _JOIN_KEYS),
        "service",
        "start_ns",
        col("span.end_time_unix_nano").alias("end_ns"),
        array_distinct("span.links").alias("links"),
    )
    dedup_window = Window.partitionBy(*_JOIN_KEYS).orderBy("message_id", "span_index")
    return (
        spans.filter("start_ns > 0 AND trace_id != '' AND span_id != ''")
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .drop("message_id", "span_index", "copy")
    )


def aggregate_span_links(
    spans: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the link count and maximum wait per window, producer and consumer.

    Join keys of heavily linked spans are salted to avoid skew. ``spans`` is the output of
    :func:`linked_spans`; it is scanned several times, so it should be materialized.
    """
    links = spans.select(
        col("service").alias("consumer"),
        "start_ns",
        xxhash64(*_JOIN_KEYS).alias("origin"),
        inline("links"),
    )
    end_ns = when(col("end_ns") > 0, col("end_ns")).alias("end_ns")
    producers = spans.select(*_JOIN_KEYS, col("service").alias("producer"), end_ns)
    resolved = SkewedGroups(links, _JOIN_KEYS).look_up(links, producers, "origin")
    return tumble(
        resolved.fillna({"producer": UNRESOLVED}).withColumn(
            "event_ms", ns_to_ms("start_ns")
        ),
        window_seconds,
        ["producer", "consumer"],
        count("*").alias("links"),
        F.max(col("start_ns") - col("end_ns")).alias("max_wait_ns"),
    )


def span_link_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up asynchronous handoffs between services and their queue wait times."""
    spans = linked_spans(read_table(spark, data_dir, "collector_messages"))
    return aggregate_span_links(
        materialize(spans, create_intermediate_folder(spark, "linked_spans"))
    )

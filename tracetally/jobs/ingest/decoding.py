"""Decode archived topics into flat span tables, dead-letter tables and partition reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from tracetally.sinks.intake import Intake
from tracetally.sinks.partitioned import write_partitioned
from tracetally.sources.messages import JSON, PROTOBUF, decode
from tracetally.sources.otlp import (
    SPAN_TABLE_PROJECTION,
    build_span_table,
    spans_of,
    start_of,
)
from tracetally.sources.rejection import REJECTED_COLUMN, is_rejected, rejected
from tracetally.sources.tables import read_table
from tracetally.storage import Folder, resolve_job_folder


def build_span_table_ingestor(
    messages: DataFrame, encoding: str, folder: Folder, strict: bool = False
) -> Intake:
    """Build a sink that partitions flat spans by start date and bad messages by arrival date."""
    spans = build_span_table(
        decode(messages, encoding, SPAN_TABLE_PROJECTION),
        ["message_id", REJECTED_COLUMN],
    )
    day = coalesce("rejected.appended_at", "event_time").cast("date")
    return Intake(spans.withColumn("day", day), folder, strict, partition_by=["day"])


def otlp_protobuf_decode(
    spark: SparkSession, data_dir: str, strict: bool = False, work_dir: str = ""
) -> DataFrame:
    """Decode the archived protobuf topic into a flat span table."""
    messages = read_table(spark, data_dir, "otlp_messages")
    folder = resolve_job_folder(spark, "spans", work_dir)
    return (
        build_span_table_ingestor(messages, PROTOBUF, folder, strict)
        .write()
        .drop("day")
    )


def otlp_json_decode(
    spark: SparkSession, data_dir: str, strict: bool = False, work_dir: str = ""
) -> DataFrame:
    """Decode the archived OTLP/JSON topic into a flat span table."""
    messages = read_table(spark, data_dir, "otlp_json_messages")
    folder = resolve_job_folder(spark, "spans", work_dir)
    return build_span_table_ingestor(messages, JSON, folder, strict).write().drop("day")


def dead_letters(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and undecodable messages from topics keyed by encoding; text becomes UTF-8."""
    rejected_dfs = (
        rejected(decode(messages, encoding, projection=None)).withColumns(
            {"encoding": lit(encoding), "payload": col("payload").cast("binary")}
        )
        for encoding, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def message_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Quarantine and list the messages from both topics that would fail a job in strict mode."""
    topics = {
        PROTOBUF: read_table(spark, data_dir, "otlp_messages"),
        JSON: read_table(spark, data_dir, "otlp_json_messages"),
    }
    folder = resolve_job_folder(spark, "dead_letters", work_dir)
    return write_partitioned(dead_letters(topics), folder, ["encoding"]).select(
        "encoding",
        "message_id",
        "topic_partition",
        "topic_offset",
        "reason",
        octet_length("payload").cast("long").alias("payload_bytes"),
    )


def describe_partitions(messages: DataFrame, encoding: str) -> DataFrame:
    """Summarize the offset range, missing offsets, bad messages and volume per topic partition.

    Distinct offsets are counted exactly with one bitmap per bucket of 32,768 offsets, so only
    bitmaps are shuffled and a skewed partition is spread across its buckets.
    """
    messages_with_size = messages.select(
        "topic_partition",
        "topic_offset",
        "payload",
        octet_length("payload").alias("bytes"),
    )
    start_times = transform(flatten(transform("resource_spans", spans_of)), start_of)
    offset = col("topic_offset")
    is_bad = is_rejected()
    bucket_stats = (
        decode(messages_with_size, encoding)
        .withColumn("starts", coalesce(start_times, array()))
        .groupBy("topic_partition", bitmap_bucket_number(offset))
        .agg(
            count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            bitmap_count(bitmap_construct_agg(bitmap_bit_position(offset))).alias(
                "offsets"
            ),
            count_if(is_bad).alias("bad_messages"),
            F.min(when(is_bad, offset)).alias("first_bad_offset"),
            F.sum(size("starts")).alias("span_count"),
            F.sum(coalesce("bytes", lit(0))).alias("payload_bytes"),
            F.max(array_max("starts")).alias("highest_start_ns"),
        )
    )
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    return bucket_stats.groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.sum("offsets")).alias("missing_offsets"),
        F.sum("bad_messages").alias("bad_messages"),
        F.min("first_bad_offset").alias("first_bad_offset"),
        F.sum("span_count").alias("span_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("highest_start_ns").alias("highest_start_ns"),
    )


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, bad messages and volume for each partition of the span topic."""
    return describe_partitions(read_table(spark, data_dir, "otlp_messages"), PROTOBUF)

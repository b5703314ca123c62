"""Stream the topic into a flattened span table and a dead-letter table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tracetally.functions.clock import HOUR, seconds
from tracetally.jobs.span_rate.replays import RESTART
from tracetally.sinks.intake import Intake
from tracetally.sinks.partitioned import with_day_and_hour_partitions
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import SPAN_TABLE_PROJECTION, build_span_table
from tracetally.sources.rejection import REJECTED_COLUMN
from tracetally.sources.tables import read_table
from tracetally.sources.topics import FolderTopic
from tracetally.storage import Folder, create_run_folder
from tracetally.streaming.runner import StreamRunner, finish


def span_archive(
    messages: DataFrame, folder: Folder, encoding: str = PROTOBUF
) -> Intake:
    """Build a sink for a topic's spans and rejected messages, both partitioned by arrival hour."""
    metadata_cols = [name for name in messages.columns if name != "payload"]
    spans = build_span_table(
        decode(messages, encoding, SPAN_TABLE_PROJECTION),
        [*metadata_cols, REJECTED_COLUMN],
    )
    return Intake(
        with_day_and_hour_partitions(spans, "appended_at"),
        folder,
        partition_by=["day", "hour"],
    )


def describe_archive(spans: DataFrame) -> DataFrame:
    """Summarize the archived spans by arrival hour and service."""
    hour_start = col("day").cast("timestamp_ntz") + seconds(col("hour") * HOUR)
    return spans.groupBy(hour_start.alias("hour_start"), "service").agg(
        count("*").alias("span_count"),
        count_distinct("message_id").alias("messages"),
        F.min("start_ns").alias("least_start_ns"),
        F.max("start_ns").alias("greatest_start_ns"),
    )


def stream_span_archive(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART
) -> DataFrame:
    """Archive the topic's spans exactly once across a restart, and return an archive summary."""
    messages = read_table(spark, data_dir, "otlp_messages")
    folder = create_run_folder(spark, "span_archive")
    topic = FolderTopic(folder / "topic", messages.schema)
    archive = span_archive(topic.stream(), folder / "archive")
    for _ in topic.replay(messages, "appended_at", [restart_at]):
        finish([archive.start(StreamRunner(folder / "checkpoint"))])
    return describe_archive(archive.accepted())

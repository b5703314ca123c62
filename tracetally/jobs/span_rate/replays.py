"""Replay an archived topic through the span rate job in each of its operating modes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracetally.jobs.span_rate.job import Period, SpanRateJob
from tracetally.plans.job_config import JobConfig, load_bundled_config, span_rate_config
from tracetally.sources.messages import JSON, PROTOBUF
from tracetally.sources.tables import read_table, stream_table
from tracetally.sources.topics import FolderTopic
from tracetally.storage import resolve_job_folder, create_run_folder
from tracetally.streaming.runner import StreamRunner, finish

# The default arrival times, in UTC, at which a replay starts or restarts the job.
FIRST_START = datetime(2025, 3, 12, 15, 30)
RESTART = datetime(2025, 3, 12, 16, 0)
# The default arrival times, in UTC, that split a replay into batches.
DELIVERY_CUTOFFS = (FIRST_START, RESTART, datetime(2025, 3, 12, 16, 30))
# The period that the archived topic covers, in the table's time zone.
ARCHIVED_PERIOD = (datetime(2025, 3, 12, 23), datetime(2025, 3, 13, 1))


def span_rate_stream(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig | None = None,
    strict: bool = False,
    work_dir: str = "",
) -> DataFrame:
    """Stream the protobuf topic and return the target table with its closed windows."""
    messages = stream_table(spark, data_dir, "otlp_messages")
    return _replay_topic(messages, PROTOBUF, config, strict, work_dir)


def span_rate_stream_json(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig | None = None,
    strict: bool = False,
    work_dir: str = "",
) -> DataFrame:
    """Stream the OTLP/JSON topic and return the target table with its closed windows."""
    messages = stream_table(spark, data_dir, "otlp_json_messages")
    return _replay_topic(messages, JSON, config, strict, work_dir)


def route_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run the same job configured to roll up response bytes per minute, environment and route."""
    return span_rate_stream(
        spark, data_dir, load_bundled_config("route_traffic"), work_dir=work_dir
    )


def span_rate_stream_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART
) -> DataFrame:
    """Stream the topic across a restart, recovering open windows without writing duplicates."""
    archive = read_table(spark, data_dir, "otlp_messages")
    folder = create_run_folder(spark, "span_rate")
    topic = FolderTopic(folder / "topic", archive.schema)
    for _ in topic.replay(archive, "appended_at", [restart_at]):
        job = SpanRateJob(span_rate_config(), folder)
        finish(job.start(topic.stream(), StreamRunner(folder / "checkpoint")))
    return job.table.rows()


def span_rate_stream_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """Start from the latest offset of a non-empty topic and roll up only new messages."""
    archive = read_table(spark, data_dir, "otlp_messages")
    folder = create_run_folder(spark, "span_rate")
    topic = FolderTopic(folder / "topic", archive.schema)
    job = SpanRateJob(span_rate_config(), folder)
    runner = StreamRunner(folder / "checkpoint")
    for _ in topic.replay(archive, "appended_at", [first_start]):
        finish(job.start(topic.stream_from_latest(runner.checkpoint), runner))
    return job.table.rows()


def span_rate_stream_guarded(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Stream a topic with clock skew in several batches, enforcing ``maxAheadSeconds``.

    Counts of future-dated and late spans are logged and written to ``lateness.json``.
    """
    archive = read_table(spark, data_dir, "collector_messages")
    folder = create_run_folder(spark, "span_rate")
    topic = FolderTopic(folder / "topic", archive.schema)
    job = SpanRateJob(config or load_bundled_config("span_rate_guarded"), folder)
    runner = StreamRunner(folder / "checkpoint")
    for _ in topic.replay(archive, "appended_at", cutoffs):
        finish(job.start(topic.stream(), runner))
    job.balance(runner).report(folder)
    return job.table.rows()


def span_rate_backfill(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig | None = None,
    strict: bool = False,
    work_dir: str = "",
) -> DataFrame:
    """Backfill the target table from the full archive, including late spans and open windows."""
    warehouse = resolve_job_folder(spark, "span_rate", work_dir)
    job = SpanRateJob(config or span_rate_config(), warehouse, strict=strict)
    job.backfill(read_table(spark, data_dir, "otlp_messages"))
    return job.table.read()


def span_rate_backfill_partial(
    spark: SparkSession,
    data_dir: str,
    period: Period = ARCHIVED_PERIOD,
    work_dir: str = "",
) -> DataFrame:
    """Overwrite one period of the stored rates from the archive, leaving other rows unchanged."""
    job = SpanRateJob(
        span_rate_config(), resolve_job_folder(spark, "span_rate", work_dir)
    )
    job.table.insert(read_table(spark, data_dir, "stored_rollups"), load_id="initial")
    job.backfill(read_table(spark, data_dir, "otlp_messages"), period)
    return job.table.read()


def _replay_topic(
    messages: DataFrame,
    encoding: str,
    config: JobConfig | None,
    strict: bool,
    work_dir: str,
) -> DataFrame:
    folder = resolve_job_folder(messages.sparkSession, "span_rate", work_dir)
    job = SpanRateJob(config or span_rate_config(), folder, encoding, strict)
    finish(job.start(messages, StreamRunner(folder / "checkpoint")))
    return job.table.rows()

"""Run the span rate job in production, streaming continuously from Kafka to the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracetally.jobs.span_rate.job import SpanRateJob
from tracetally.sources.topics import normalize_kafka_records
from tracetally.storage import Folder
from tracetally.streaming.runner import StreamRunner

TRIGGER_SECONDS = 5.0


def start_live(
    job: SpanRateJob,
    records: DataFrame,
    checkpoint: Folder,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> list[StreamingQuery]:
    """Start ``job`` on a stream of Kafka records. Its queries run until they are stopped."""
    return job.start(
        normalize_kafka_records(records), StreamRunner(checkpoint, trigger_seconds)
    )

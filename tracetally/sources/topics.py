"""Streaming sources: Kafka topics and file-backed topics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from tracetally.functions.clock import timestamp_literal, to_utc_ntz
from tracetally.session import CONCURRENT_WRITER_SETTINGS, overriding
from tracetally.storage import Folder

# The topic to which the OpenTelemetry collector exports spans by default.
DEFAULT_TOPIC = "otlp_spans"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reading it requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, from_latest: bool) -> dict[str, str]:
        """Return the Kafka source options.

        Starting offsets apply only to the first run; restarts resume from the checkpoint.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            **self.options,
        }

    def stream(self, spark: SparkSession, from_latest: bool = True) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options(from_latest))
            .load()
        )


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the column names used by archived topics."""
    return kafka_df.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        to_utc_ntz("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )


class FolderTopic:
    """A file-backed topic partitioned by delivery number: ``<folder>/delivery=<n>/*.parquet``.

    Each delivery is staged and then renamed into place, so it becomes visible atomically.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def next_delivery(self) -> int:
        """Return the next delivery number."""
        return max(map(int, self.folder.values("delivery")), default=-1) + 1

    def publish(self, df: DataFrame) -> None:
        """Append ``df`` as a new delivery partition."""
        staging_dir = self.folder.new_child("_staging")
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(self.folder / f"delivery={self.next_delivery()}")

    def replay(
        self, archive_df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
    ) -> Iterator[int]:
        """Publish an archive in chunks, yielding the chunk index after each one.

        Each timestamp in ``cutoffs`` starts a new chunk, based on ``arrival_col``. The archive is
        scanned once, regardless of the number of chunks.
        """
        chunk_col = sum(
            (
                (col(arrival_col) >= timestamp_literal(cutoff)).cast("int")
                for cutoff in cutoffs
            ),
            lit(0),
        )
        staging_dir = self.folder.new_child("_staging")
        with overriding(archive_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            archive_df.withColumn("piece", chunk_col).write.partitionBy(
                "piece"
            ).parquet(staging_dir.path)
        for chunk_index in range(len(cutoffs) + 1):
            chunk_dir = staging_dir / f"piece={chunk_index}"
            if chunk_dir.exists():
                chunk_dir.move_to(self.folder / f"delivery={self.next_delivery()}")
            yield chunk_index
        staging_dir.discard()

    def stream(self, first_delivery: int = 0) -> DataFrame:
        """Stream from ``first_delivery`` onward. Earlier partitions are pruned and never read."""
        self.folder.create()
        schema = StructType(list(self.schema.fields)).add("delivery", LongType())
        df = self.folder.spark.readStream.schema(schema).parquet(self.folder.path)
        return df.filter(col("delivery") >= first_delivery).drop("delivery")

    def stream_from_latest(self, checkpoint: Folder) -> DataFrame:
        """Stream the deliveries published after the job that owns ``checkpoint`` first started.

        The starting position is checkpointed, so a restart does not skip data that arrived while
        the job was down.
        """
        return self.stream(
            int(checkpoint.remember("first_delivery", str(self.next_delivery())))
        )

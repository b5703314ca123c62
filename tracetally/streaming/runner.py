"""Lifecycle management for streaming queries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracetally.plans.errors import ConfigError
from tracetally.session import is_single_machine, overriding
from tracetally.storage import Folder
from tracetally.streaming.guard import FUTURE_EVENTS_METRIC
from tracetally.streaming.ledger import MetricsLog

log = logging.getLogger(__name__)

# Takes a micro-batch and a load ID that is stable across retries of that micro-batch.
InsertFn = Callable[[DataFrame, str], None]

# Keep state off-heap when it grows with traffic rather than with the number of services.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, Hadoop spawns a process for each FileContext rename and writes its own checksum
# files. For a small stream, each of these takes longer than processing the data.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Spark disables AQE for stateful streams. The micro-batch is already planned by write time, so
# re-enable AQE for the write to avoid producing one small file per state partition.
_ADAPTIVE_WRITE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_POLL_SECONDS = 1
# Late rows dropped by a stateful operator. Each row is one event or an aggregate of several.
LATE_ROWS_METRIC = "late_rows"


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query. Restarting with the same ``checkpoint`` restores progress and state.

    With ``trigger_seconds``, the query runs until stopped; otherwise it processes the available
    data and terminates. ``settings`` are Spark config overrides for this query only.
    """

    checkpoint: Folder
    trigger_seconds: float | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def ledger(self) -> MetricsLog:
        """The metrics log for all runs of this stream."""
        return MetricsLog(self.checkpoint / "counts")

    def branch(self, name: str) -> StreamRunner:
        """Return a runner with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=self.checkpoint / name)

    def stream_id(self) -> str:
        """Return the stream ID, which is generated on the first run and stable across restarts."""
        return self.checkpoint.remember("stream_id", uuid.uuid4().hex[:12])

    def check_unchanged(self, state_layout: str) -> None:
        """Raise ``ConfigError`` if the checkpoint was written with a different state layout.

        Spark only detects type changes. If the window duration or measure changed, it would
        silently mix the old open windows with the new ones.
        """
        saved_layout = self.checkpoint.remember("layout", state_layout)
        if saved_layout != state_layout:
            raise ConfigError(
                "checkpoint", f"{self.checkpoint.path} holds the {saved_layout}"
            )

    def with_settings(self, settings: Mapping[str, str]) -> StreamRunner:
        """Return a copy with additional settings. Existing settings take precedence."""
        return replace(self, settings={**settings, **self.settings})

    def start(self, df: DataFrame, insert_fn: InsertFn) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``insert_fn``.

        Batch IDs start at 0 in every checkpoint, so the load ID also includes the stream ID.
        This lets multiple jobs write to the same table.
        """
        stream_id = self.stream_id()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with overriding(batch_df.sparkSession, _ADAPTIVE_WRITE_SETTINGS):
                insert_fn(batch_df, f"{stream_id}-{batch_id}")

        return self._start(df, df.writeStream.foreachBatch(write_batch))

    def start_files(
        self, df: DataFrame, output_dir: Folder, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a folder with Spark's exactly-once Parquet sink."""
        writer = df.writeStream.format("parquet").option("path", output_dir.path)
        return self._start(df, writer.partitionBy(*partition_by))

    def follow(self, query: StreamingQuery) -> None:
        """Wait for ``query`` to terminate, recording each micro-batch's metrics as it runs."""
        last_batch_id = -1
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                last_batch_id = self._enter_progress(query, after=last_batch_id)
        finally:
            query.stop()
            self._enter_progress(query, after=last_batch_id)

    def upstream(self, query: StreamingQuery) -> StreamingQuery:
        """In ``availableNow`` mode, wait for ``query`` so downstream queries see all its output."""
        if self.trigger_seconds is None:
            finish([query])
        return query

    def _enter_progress(self, query: StreamingQuery, after: int) -> int:
        for progress in query.recentProgress:
            if progress.batchId > after and "addBatch" in progress.durationMs:
                after = progress.batchId
                late_count = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                metrics = {LATE_ROWS_METRIC: late_count}
                for row in progress.observedMetrics.values():
                    metrics |= row.asDict()
                self.ledger.record(f"batch-{after}", metrics)
                if late_count or metrics.get(FUTURE_EVENTS_METRIC):
                    message = "batch %d left out %d events too far ahead and at least %d late ones"
                    log.warning(
                        message, after, metrics.get(FUTURE_EVENTS_METRIC, 0), late_count
                    )
        return after

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        writer = writer.option("checkpointLocation", (self.checkpoint / "query").path)
        # A query copies the session config when it starts.
        with overriding(df.sparkSession, {**self._defaults(), **self.settings}):
            return writer.outputMode("append").start()

    def _defaults(self) -> dict[str, str]:
        """Return the default settings for single-machine sessions.

        Unless shuffle partitions are set, use one state store per core instead of Spark's 200.
        """
        spark = self.checkpoint.spark
        partitions_key = "spark.sql.shuffle.partitions"
        if not is_single_machine(spark):
            return {}
        defaults = (
            dict(_LOCAL_CHECKPOINT_SETTINGS) if self.checkpoint.is_local() else {}
        )
        if spark.conf.get(partitions_key, None) is None:
            defaults[partitions_key] = str(spark.sparkContext.defaultParallelism)
        return defaults


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def process_backlog(
    df: DataFrame, folder: Folder, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Process a stream's backlog into ``folder`` and return all output written there.

    Dropped event counts are logged and recorded in the metrics log at ``checkpoint/counts``.
    """
    runner = StreamRunner(folder / "checkpoint", settings=settings or {})
    runner.follow(runner.start_files(df, folder / "output"))
    return emitted(df, folder / "output")


def emitted(df: DataFrame, output_dir: Folder) -> DataFrame:
    """Read the output that :meth:`StreamRunner.start_files` has written so far for ``df``."""
    return df.sparkSession.read.schema(df.schema.toDDL()).parquet(output_dir.path)

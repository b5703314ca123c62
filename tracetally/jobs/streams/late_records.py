"""Two strategies for late-arriving records: drop them, or upsert them into the rollup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StructType

from tracetally.functions.clock import MINUTE
from tracetally.jobs.span_rate.replays import DELIVERY_CUTOFFS
from tracetally.operators.rollup import (
    EVENT_COUNT_COL,
    aggregate_measure,
    partial_rollup,
    rollup,
)
from tracetally.plans.rollup_spec import (
    RATE_WINDOW_SECONDS,
    GroupField,
    Measure,
    RollupSpec,
)
from tracetally.sinks.loads import LoadTables
from tracetally.sinks.partitioned import (
    PartitionedTable,
    with_day_partition,
    with_day_and_hour_partitions,
)
from tracetally.sources.records import read_records
from tracetally.sources.rejection import accepted
from tracetally.sources.tables import read_table
from tracetally.sources.topics import FolderTopic
from tracetally.storage import Folder, cached, create_run_folder
from tracetally.streaming.closing import WindowCloser
from tracetally.streaming.guard import FUTURE_EVENTS_METRIC, is_future_event
from tracetally.streaming.lateness import ENTERED, EventCounts
from tracetally.streaming.runner import StreamRunner, finish

# A reader of a live table has this many micro-batches to finish before its files are deleted.
RETAINED_VERSIONS = 60
WEIGHT_PER_SERVICE = RollupSpec(
    RATE_WINDOW_SECONDS,
    Measure("total", "$.count", "sum"),
    (GroupField("service", "$.service"),),
)


def filter_valid_records(records: DataFrame, spec: RollupSpec) -> DataFrame:
    """Return the records that pass validation and have a positive event time."""
    return accepted(read_records(records.filter(col("event_ms") > 0), spec))


def replay_dropping_late(
    archive: DataFrame,
    spec: RollupSpec,
    cutoffs: Sequence[datetime],
    folder: Folder,
    max_ahead_seconds: int | None = None,
) -> tuple[DataFrame, EventCounts]:
    """Replay records one delivery at a time; return the finalized windows and event counts."""
    topic = FolderTopic(folder / "topic", archive.schema)
    ingest_runner, rollup_runner = map(
        StreamRunner(folder / "checkpoint").branch, ("intake", "rollup")
    )
    staging_tables = LoadTables(folder / "intake", "outcome")
    window_closer = WindowCloser(spec, staging_tables, ENTERED, rollup_runner)
    output_template = rollup(filter_valid_records(archive, spec), spec).select(
        *spec.row_columns
    )
    table = PartitionedTable(
        folder / "windows", with_day_partition(output_template, "timestamp").schema
    )
    is_future = is_future_event(col("event_ms"), "received_at", max_ahead_seconds)
    outcome = when(is_future, FUTURE_EVENTS_METRIC).otherwise(ENTERED)

    def stage_batch(records: DataFrame, load_id: str) -> None:
        classified = filter_valid_records(records, spec).withColumn("outcome", outcome)
        partials = partial_rollup(classified, spec, "outcome")
        counts = staging_tables.add_counted(
            partials, load_id, EVENT_COUNT_COL, (ENTERED, FUTURE_EVENTS_METRIC)
        )
        window_closer.landed(load_id, counts[ENTERED], counts[FUTURE_EVENTS_METRIC])

    def append_windows(windows: DataFrame, load_id: str) -> None:
        table.append(with_day_partition(windows, "timestamp"), load_id)

    for _ in topic.replay(archive, "received_at", cutoffs):
        finish([ingest_runner.start(topic.stream(), stage_batch)])
        finish([window_closer.start(append_windows)])
    return table.read().drop("day"), EventCounts.of(rollup_runner)


def stream_late_drop(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    max_ahead_seconds: int | None = None,
) -> DataFrame:
    """Write each window once to an append-only table and report the dropped late records."""
    folder = create_run_folder(spark, "late_drop")
    archive = read_table(spark, data_dir, "span_records")
    windows, event_counts = replay_dropping_late(
        archive, WEIGHT_PER_SERVICE, cutoffs, folder, max_ahead_seconds
    )
    event_counts.report(folder)
    return windows


class LiveRollup:
    """A rollup table that upserts every micro-batch, however late its records are.

    The table holds the aggregation state, so the stream is stateless and needs no watermark.
    The table is partitioned by hour, and a micro-batch rewrites only the affected partitions.
    """

    def __init__(self, spec: RollupSpec, folder: Folder):
        if spec.measure.method == "avg":
            raise ValueError(
                "rates that were cut to integers cannot be merged; keep the sum"
            )
        self.spec = spec
        columns = [
            "window_start timestamp_ntz",
            *(f"`{name}` string" for name in spec.group_names),
            f"timestamp timestamp_ntz, `{spec.measure.name}` bigint, deliveries int",
            "day date, hour int",
        ]
        schema = StructType.fromDDL(", ".join(columns))
        sort_columns = [*spec.group_names, desc("window_start")]
        self.table = PartitionedTable(folder, schema, ["day", "hour"], sort_columns)

    def merge(self, records: DataFrame, load_id: str) -> None:
        """Aggregate ``records`` and upsert the resulting windows. Idempotent per ``load_id``."""
        windows = rollup(filter_valid_records(records, self.spec), self.spec)
        updates = with_day_and_hour_partitions(
            windows.withColumn("deliveries", lit(1)), "window_start"
        )

        def merge_updates(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy("day", "hour", "window_start", *self.spec.group_names)
                .agg(
                    F.min("timestamp").alias("timestamp"),
                    aggregate_measure(self.spec),
                    F.sum("deliveries").cast("int").alias("deliveries"),
                )
            )

        with cached(updates):
            affected_partitions = self.table.partitions_of(updates)
            self.table.rewrite(affected_partitions, merge_updates, load_id)
        self.table.reclaim(affected_partitions, spared=RETAINED_VERSIONS)

    def rows(self) -> DataFrame:
        """Return the window aggregates for all records merged so far."""
        return self.table.read().drop("day", "hour")


def stream_late_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Maintain a live per-minute rollup table, upserting late records as they arrive."""
    folder = create_run_folder(spark, "late_upsert")
    archive = read_table(spark, data_dir, "span_records")
    topic = FolderTopic(folder / "topic", archive.schema)
    live_rollup = LiveRollup(
        replace(WEIGHT_PER_SERVICE, window_seconds=MINUTE), folder / "windows"
    )
    for _ in topic.replay(archive, "received_at", cutoffs):
        finish(
            [
                StreamRunner(folder / "checkpoint").start(
                    topic.stream(), live_rollup.merge
                )
            ]
        )
    return live_rollup.rows()

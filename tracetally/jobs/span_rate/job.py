"""Decode trace messages, apply the configured rollup to their spans, and store the windows."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when, zeroifnull
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from tracetally.functions.clock import ns_to_ms
from tracetally.operators.rollup import (
    EVENT_COUNT_COL,
    finalize_partials,
    partial_rollup,
    partial_schema,
    rollup,
)
from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import JobConfig
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.session import SMALL_ARROW_BATCH_SETTINGS, overriding
from tracetally.sinks.database import DatabaseTable
from tracetally.sinks.loads import LoadTables
from tracetally.sinks.target import TargetTable
from tracetally.sources.messages import PROTOBUF
from tracetally.sources.rejection import REJECTED_COLUMN, fail_on_rejected, is_rejected
from tracetally.sources.span_records import SpanRecordReader
from tracetally.storage import Folder
from tracetally.streaming.closing import WindowCloser
from tracetally.streaming.guard import FUTURE_EVENTS_METRIC, is_future_event
from tracetally.streaming.lateness import EventCounts
from tracetally.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
OUTSIDE = "outside"
Period = tuple[datetime, datetime]


def rollup_spans(records: DataFrame, spec: RollupSpec) -> DataFrame:
    """Aggregate span records with a non-null measure into rows of time, group keys and measure."""
    valid_records = records.filter(col(spec.measure.name).isNotNull())
    events = valid_records.withColumn("event_ms", ns_to_ms("start_ns"))
    return rollup(events, spec).select(*spec.row_columns)


class SpanIngestor(LoadTables):
    """Stages spans as partial aggregates per window and group, and quarantines bad messages."""

    def __init__(self, folder: Folder, spec: RollupSpec, message_schema: StructType):
        super().__init__(folder, "outcome")
        self._spec = spec
        self._dead_letter = StructType(list(message_schema.fields)).add(
            "reason", StringType()
        )

    def land(self, records: DataFrame, outcome: Column, load_id: str) -> dict[str, int]:
        """Write ``records`` partitioned by ``outcome`` and return the count for each outcome."""
        outcome = when(is_rejected(), QUARANTINED).otherwise(outcome)
        classified = records.withColumn("outcome", outcome)
        partials = partial_rollup(classified, self._spec, "outcome", REJECTED_COLUMN)
        return self.add_counted(
            partials,
            load_id,
            EVENT_COUNT_COL,
            (ACCEPTED, QUARANTINED, FUTURE_EVENTS_METRIC, OUTSIDE),
        )

    def accepted(self) -> DataFrame:
        """Return the partial aggregates of the accepted spans."""
        return self.read(ACCEPTED, partial_schema(self._spec))

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages, unchanged, with their ``reason``. They never expire."""
        schema = (
            StructType()
            .add(REJECTED_COLUMN, self._dead_letter)
            .add(EVENT_COUNT_COL, LongType())
        )
        copies = explode(sequence(lit(1), EVENT_COUNT_COL))
        return (
            self.read(QUARANTINED, schema)
            .select(REJECTED_COLUMN, copies)
            .select(f"{REJECTED_COLUMN}.*")
        )


class SpanRateJob:
    """Runs one rollup over a span topic, as a stream or as a backfill.

    The constructor validates the config and creates the target table if it does not exist: in the
    database if the config specifies a host, otherwise in ``warehouse``. Messages that cannot be
    decoded are quarantined in ``warehouse``, or fail the job in ``strict`` mode.
    """

    def __init__(
        self,
        config: JobConfig,
        warehouse: Folder,
        encoding: str = PROTOBUF,
        strict: bool = False,
    ):
        self._reader = SpanRecordReader(config.rollup)
        self.spec = config.rollup
        self.encoding = encoding
        self.strict = strict
        self._max_ahead_seconds = config.max_ahead_seconds
        self._intakes = warehouse / f"{config.table.folder_name}_intake"
        if config.connection.host:
            self.table = DatabaseTable(config.table, config.connection)
            self.table.create(warehouse.spark)
        else:
            self.table = TargetTable.create(warehouse, config.table, strict)

    def start(self, messages: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        """Insert each window once, when it closes. Spans without a positive start are dropped.

        One query decodes the topic and stages partial aggregates and rejected messages; a second
        finalizes the windows. A strict job that failed on a bad message can resume as non-strict.
        """
        ingestor = self.intake(messages, runner)
        closer = WindowCloser(self.spec, ingestor, ACCEPTED, runner.branch("rollup"))
        is_future = is_future_event(
            col("event_ms"), "appended_at", self._max_ahead_seconds
        )

        def stage_batch(batch: DataFrame, load_id: str) -> None:
            counts = ingestor.land(
                batch,
                when(is_future, FUTURE_EVENTS_METRIC).otherwise(ACCEPTED),
                load_id,
            )
            closer.landed(load_id, counts[ACCEPTED], counts[FUTURE_EVENTS_METRIC])

        records = self._records(messages, "appended_at")
        filtered = records.filter(is_rejected() | (col("start_ns") > 0))
        ingest_query = (
            runner.branch("intake")
            .with_settings(SMALL_ARROW_BATCH_SETTINGS)
            .start(filtered, stage_batch)
        )
        return [runner.upstream(ingest_query), closer.start(self.table.insert)]

    def intake(self, messages: DataFrame, runner: StreamRunner) -> SpanIngestor:
        """Return the ingestor for ``runner``'s stream, which also holds its quarantine table."""
        folder = self._intakes / f"stream-{runner.stream_id()}"
        return SpanIngestor(folder, self.spec, messages.schema)

    def balance(self, runner: StreamRunner) -> EventCounts:
        """Return the stored, late and future-dated span counts of a stream that has caught up."""
        return EventCounts.of(runner.branch("rollup"))

    def backfill(
        self, messages: DataFrame, period: Period | None = None
    ) -> SpanIngestor:
        """Compute and upsert every window in an archive, leaving other stored windows unchanged.

        Given a window-aligned ``period`` in the table's time zone, overwrite all stored rows in it
        and ignore spans outside it. The ingestor's ``counts.json`` records the number of ignored
        spans, accepted spans and quarantined messages.
        """
        if not isinstance(self.table, TargetTable):
            raise ConfigError(
                "table", "a backfill replaces rows, which needs a table in files"
            )
        is_in_period = self._is_inside(period) if period else lit(True)
        ingestor = SpanIngestor(
            self._intakes.new_child("backfill"), self.spec, messages.schema
        )
        with overriding(messages.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            outcome = when(is_in_period, ACCEPTED).otherwise(OUTSIDE)
            counts = ingestor.land(self._records(messages), outcome, "archive")
        ingestor.folder.remember("counts.json", json.dumps(counts))
        if counts[OUTSIDE]:
            log.warning(
                "%d spans start outside the period and change nothing", counts[OUTSIDE]
            )

        windows = finalize_partials(ingestor.accepted(), self.spec).select(
            *self.spec.row_columns
        )
        if period:
            self.table.replace_period(windows, *period)
        else:
            self.table.upsert(windows, self.spec)
        ingestor.release(ACCEPTED, "archive")
        return ingestor

    def _records(self, messages: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return spans with a non-null measure, with ``event_ms`` added, plus rejected messages."""
        records = self._reader.of_messages(messages, self.encoding, passthrough_cols)
        checked = fail_on_rejected(records) if self.strict else records
        measure_col = self.spec.measure.name
        filtered = checked.filter(is_rejected() | col(measure_col).isNotNull())
        return filtered.withColumns(
            {"event_ms": ns_to_ms("start_ns"), measure_col: zeroifnull(measure_col)}
        )

    def _is_inside(self, period: Period) -> Column:
        epoch = datetime(1970, 1, 1) + timedelta(hours=self.spec.utc_offset_hours)
        window = timedelta(seconds=self.spec.window_seconds)
        since, until = (bound - epoch for bound in period)
        if since % window or until % window or until <= since:
            raise ValueError("the period must consist of whole windows")
        since_ms, until_ms = (
            bound // timedelta(milliseconds=1) for bound in (since, until)
        )
        return col("event_ms").between(since_ms, until_ms - 1)

"""Join child spans to their parents in a stream, regardless of arrival order."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracetally.functions.clock import HOUR, to_epoch_ms, from_epoch_ms
from tracetally.functions.integers import divide_toward_zero
from tracetally.operators.skew import broadcast_if_small, join_many_to_many
from tracetally.operators.spans import has_ids, started
from tracetally.sinks.partitioned import PartitionedTable
from tracetally.sources.tables import stream_table
from tracetally.storage import (
    Folder,
    create_intermediate_folder,
    resolve_job_folder,
    materialize,
    releasing_interim_tables,
)
from tracetally.streaming.ledger import MetricsLog
from tracetally.streaming.runner import StreamRunner, finish

log = logging.getLogger(__name__)

LINK_COLUMNS = (
    "trace_id",
    "span_id",
    "parent_span_id",
    "service",
    "start_ns",
    "received_at",
)
# Maximum expected delay from a span's start to its arrival: its duration plus exporter retries.
EXPORT_DELAY_SECONDS = 6 * HOUR

_SPAN_COLUMNS = [
    "trace_id",
    "span_id",
    "parent_span_id",
    "service",
    "start_ns",
    "event_ms",
]
_PENDING_SPAN_SCHEMA = """trace_id string, span_id string, parent_span_id string, service string,
    start_ns bigint, event_ms bigint, arrival_hour bigint"""
_CALL_PAIR_SCHEMA = """trace_id string, span_id string, parent_span_id string, caller string, callee string,
    offset_ns bigint, day date"""


class CallMatcher:
    """Joins parent and child spans of different services that start within ``tolerance_seconds``.

    A stream-stream join would keep all children of one parent in one state partition, and one
    skewed clock would advance its watermark. Instead, each micro-batch is combined with the pending
    spans of its traces in a batch join, which can be salted. No span is ever dropped as late.

    A matching span starts within the tolerance and arrives within the export delay of its start.
    Spans are therefore retained for the sum of the two, based on arrival time only, then evicted
    with their arrival-hour partition. The ``ledger`` counts evicted spans as ``expired`` and spans
    that exceeded the export delay as ``overdue``. Only overdue spans can have missed a match.
    """

    def __init__(
        self,
        folder: Folder,
        tolerance_seconds: int = 60,
        export_delay_seconds: int = EXPORT_DELAY_SECONDS,
    ):
        self.reach_ms = tolerance_seconds * 1000
        self.export_delay_ms = export_delay_seconds * 1000
        self.pairs = PartitionedTable(
            folder / "pairs", StructType.fromDDL(_CALL_PAIR_SCHEMA)
        )
        self.waiting = PartitionedTable(
            folder / "waiting",
            StructType.fromDDL(_PENDING_SPAN_SCHEMA),
            ["arrival_hour"],
            ["event_ms"],
        )
        self.ledger = MetricsLog(folder / "counts")
        self._hours_kept = math.ceil((export_delay_seconds + tolerance_seconds) / HOUR)

    def match(self, spans: DataFrame, load_id: str) -> None:
        """Append the pairs that a micro-batch completes. Idempotent for a given ``load_id``."""
        incoming = (
            started(spans)
            .filter(has_ids())
            .groupBy(*_SPAN_COLUMNS)
            .agg(to_epoch_ms(F.max("received_at")).alias("arrival_ms"))
            .withColumn("arrival_hour", divide_toward_zero("arrival_ms", HOUR * 1000))
        )
        observation = Observation()
        delay_ms = col("arrival_ms") - col("event_ms")
        incoming = incoming.observe(
            observation,
            count("*").alias("spans"),
            count_if(delay_ms > self.export_delay_ms).alias("overdue"),
            F.min("event_ms").alias("earliest_ms"),
            F.max("arrival_hour").alias("hour"),
        )
        with releasing_interim_tables():
            incoming = materialize(
                incoming, create_intermediate_folder(spans.sparkSession, "arrived")
            )
            metrics = observation.get
            if not metrics["spans"]:
                return
            candidates = self._with_waiting(
                incoming, metrics["spans"], metrics["earliest_ms"]
            )
            self.pairs.append(self._new_pairs(candidates), load_id)
            expired_count = self._keep_recent(
                incoming, metrics["hour"] - self._hours_kept
            )
        self.ledger.record(
            load_id, {"expired": expired_count, "overdue": metrics["overdue"]}
        )
        if metrics["overdue"]:
            log.warning("%d spans exceeded the export delay", metrics["overdue"])

    def _with_waiting(
        self, incoming: DataFrame, span_count: int, earliest_ms: int
    ) -> DataFrame:
        """Union incoming spans with pending spans they could match. Resent spans are not new."""
        new_spans = incoming.select(*_SPAN_COLUMNS, lit(True).alias("is_new"))
        if not self.waiting.partitions():
            return new_spans
        trace_hashes = new_spans.select(xxhash64("trace_id").alias("trace")).distinct()
        in_range = self.waiting.read().filter(
            col("event_ms") >= earliest_ms - self.reach_ms
        )
        is_same_trace = xxhash64("trace_id") == col("trace")
        pending_spans = in_range.join(
            broadcast_if_small(trace_hashes, span_count), is_same_trace, "semi"
        )
        combined = new_spans.union(pending_spans.select(*_SPAN_COLUMNS, lit(False)))
        deduplicated = combined.groupBy(*_SPAN_COLUMNS).agg(
            bool_and("is_new").alias("is_new")
        )
        return materialize(
            deduplicated, create_intermediate_folder(incoming.sparkSession, "known")
        )

    def _keep_recent(self, incoming: DataFrame, cutoff_hour: int) -> int:
        """Retain spans from ``cutoff_hour`` on, evict the rest, and return the evicted count."""
        is_recent = col("arrival_hour") >= cutoff_hour
        self.waiting.append(incoming.filter(is_recent))
        expired_partitions = [
            name
            for name in self.waiting.partitions()
            if int(name.split("=")[1]) < cutoff_hour
        ]
        expired_spans = self.waiting.read(expired_partitions).unionByName(
            incoming.filter(~is_recent).drop("arrival_ms")
        )
        expired_count = expired_spans.count()
        self.waiting.retire(expired_partitions)
        self.waiting.reclaim(expired_partitions)
        return expired_count

    def _new_pairs(self, spans: DataFrame) -> DataFrame:
        """Return new call pairs. A time bucket in the join key limits reused IDs to nearby rows."""
        bucket_ms = 2 * self.reach_ms + 1
        event_ms = col("event_ms")
        bucket_bounds = (
            divide_toward_zero(event_ms + offset, bucket_ms)
            for offset in (-self.reach_ms, self.reach_ms)
        )
        parents = spans.select(
            "trace_id",
            col("span_id").alias("parent_span_id"),
            explode(sequence(*bucket_bounds)).alias("period"),
            struct("service", "start_ns", "event_ms", "is_new").alias("parent"),
        )
        children = spans.filter(col("parent_span_id").isNotNull())
        children = children.withColumn(
            "period", divide_toward_zero(event_ms, bucket_ms)
        )
        return (
            join_many_to_many(
                children, parents, ["trace_id", "parent_span_id", "period"]
            )
            .filter(col("service") != col("parent.service"))
            .filter(F.abs(col("event_ms") - col("parent.event_ms")) <= self.reach_ms)
            .groupBy(
                "trace_id",
                "span_id",
                "parent_span_id",
                col("parent.service").alias("caller"),
                col("service").alias("callee"),
                (col("start_ns") - col("parent.start_ns")).alias("offset_ns"),
            )
            .agg(
                bool_and(col("is_new") | col("parent.is_new")).alias("is_new"),
                from_epoch_ms(F.min("event_ms")).cast("date").alias("day"),
            )
            .filter("is_new")
        )


def stream_call_pairs(
    spark: SparkSession,
    data_dir: str,
    export_delay_seconds: int = EXPORT_DELAY_SECONDS,
    work_dir: str = "",
) -> DataFrame:
    """Match child spans to their parents within the stream, to feed a live service map."""
    folder = resolve_job_folder(spark, "call_pairs", work_dir)
    matcher = CallMatcher(folder, export_delay_seconds=export_delay_seconds)
    # Spark does not push column pruning through a micro-batch, so select the columns up front.
    spans = stream_table(spark, data_dir, "spans").select(*LINK_COLUMNS)
    finish([StreamRunner(folder / "checkpoint").start(spans, matcher.match)])
    return matcher.pairs.read().drop("day")

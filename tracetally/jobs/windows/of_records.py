"""Rollups whose measure is read from JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracetally.functions.attributes import coalesce_unknown
from tracetally.functions.clock import HOUR, MINUTE, to_epoch_us
from tracetally.functions.integers import divide_toward_zero
from tracetally.operators.rollup import aggregate_measure, first_seen, rollup, tumble
from tracetally.plans.rollup_spec import GroupField, Measure, RollupSpec
from tracetally.sinks.intake import Intake
from tracetally.sources.records import read_records
from tracetally.sources.rejection import REJECTED_COLUMN
from tracetally.sources.tables import read_table
from tracetally.storage import Folder, create_run_folder

SERVICE = GroupField("service", "$.service")
REGION = GroupField("region", "$.region")


def rollup_records(
    records: DataFrame, spec: RollupSpec, folder: Folder, strict: bool = False
) -> DataFrame:
    """Roll up JSON records. Quarantine rejected records in ``folder``, or fail if ``strict``."""
    columns = ["event_ms", *spec.group_names, spec.measure.name, REJECTED_COLUMN]
    return rollup(
        Intake(read_records(records, spec).select(columns), folder, strict).write(),
        spec,
    )


def window_sum_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum response bytes per service and minute."""
    spec = RollupSpec(MINUTE, Measure("bytes", "$.http.bytes", "sum"), (SERVICE,))
    return _rollup_span_records(spark, data_dir, spec)


def window_min_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of free queue slots per service and five-minute window."""
    spec = RollupSpec(
        5 * MINUTE, Measure("min_free", "$.queue.free", "min"), (SERVICE,)
    )
    return _rollup_span_records(spark, data_dir, spec)


def window_rate_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's signed change in queue size per second, in 7-second windows."""
    spec = RollupSpec(7, Measure("rate", "$.queue.delta", "avg"), (REGION,))
    return _rollup_span_records(spark, data_dir, spec)


def window_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum record weights per service, region and hour."""
    spec = RollupSpec(HOUR, Measure("total", "$.count", "sum"), (SERVICE, REGION))
    return _rollup_span_records(spark, data_dir, spec)


def event_table_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a JSON measure per hour over an event table with typed time and grouping columns."""
    events = read_table(spark, data_dir, "events")
    spec = RollupSpec(HOUR, Measure("total", "$.k", "sum"))
    normalized_events = events.withColumns(
        {
            "event_ms": divide_toward_zero(to_epoch_us(col("ts")), 1000),
            "service": coalesce_unknown("event_type"),
        }
    )
    parsed_events = read_records(normalized_events, spec, "props").select(
        "event_ms", "service", "total", REJECTED_COLUMN
    )
    valid_events = Intake(parsed_events, create_run_folder(spark, "events")).write()
    return tumble(
        valid_events, HOUR, ["service"], first_seen(), aggregate_measure(spec)
    )


def _rollup_span_records(
    spark: SparkSession, data_dir: str, spec: RollupSpec
) -> DataFrame:
    records = read_table(spark, data_dir, "span_records")
    return rollup_records(records, spec, create_run_folder(spark, "records"))

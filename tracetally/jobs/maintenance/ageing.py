"""Lifecycle management for stored rates: compaction, downsampling and TTL expiry."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, lit, when

from tracetally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_epoch_ms,
    from_epoch_ms,
    timestamp_literal,
)
from tracetally.functions.integers import floor_to
from tracetally.jobs.maintenance.layout import create_rate_table
from tracetally.operators.rollup import aggregate_values
from tracetally.operators.stored_rates import totals_per
from tracetally.plans.job_config import span_rate_config
from tracetally.plans.names import quoted, make_unique_name
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS, RollupSpec
from tracetally.plans.table_spec import TableColumn
from tracetally.sinks.partitioned import write_partitioned
from tracetally.sinks.target import TargetTable
from tracetally.sources.tables import read_table
from tracetally.storage import create_run_folder

# Default reference time, in the table's time zone.
NOW = datetime(2025, 3, 15, 6)
# (bucket size in seconds, maximum age in calendar days). Older rows get daily buckets.
DOWNSAMPLING_TIERS = ((MINUTE, 1), (HOUR, 7))


def expire(table: TargetTable, now: datetime) -> None:
    """Delete rows whose TTL has expired as of ``now``, given in the table's time zone.

    Fully expired partitions are dropped without being read, and newer ones are left untouched.
    Only the partition containing the cutoff is rewritten, and only if it has expired rows.
    """
    if table.spec.ttl_days is None:
        return
    cutoff = now - timedelta(days=table.spec.ttl_days)
    table.retire(name for name in table.partitions() if _is_before(name, cutoff.date()))

    boundary_partitions = [table.partition(cutoff.date())]
    is_expired = table.time <= timestamp_literal(cutoff)
    if not table.read(boundary_partitions).filter(is_expired).isEmpty():
        table.rewrite(boundary_partitions, lambda df: df.filter(~is_expired))


def _is_before(partition: str, day: date) -> bool:
    """Return whether the partition's date is before ``day``.

    ISO dates sort lexicographically, except that years after 9999 have a ``+`` prefix.
    """
    partition_value = partition.partition("=")[2]
    return not partition_value.startswith("+") and partition_value < day.isoformat()


def target_table_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the rates partitioned by day, apply the TTL and return the remaining rows."""
    table = create_rate_table(read_table(spark, data_dir, "stored_rollups"))
    expire(table, now)
    table.reclaim()
    return table.read().select("day", "ts", "service", "cnt")


def compact(
    table: TargetTable, rollup: RollupSpec, days: Iterable[date] | None = None
) -> None:
    """Merge rows from separate inserts into one per group and window, for ``days`` (default: all).

    The earliest timestamp is kept, and the columns after the group columns are aggregated with
    the rollup's method. Each partition is replaced atomically and rows never move between
    partitions, so an interrupted run neither loses nor duplicates data.
    """
    group_columns = table.group_columns(rollup)
    day_column = table.spec.day_column
    method = rollup.measure.method

    def aggregate_measure(column: TableColumn) -> Column:
        value = col(quoted(column.name))
        is_non_int64_sum = method in ("sum", "avg") and column.type != "Int64"
        return (
            F.sum(value) if is_non_int64_sum else aggregate_values(value, method)
        ).alias(column.name)

    def merge_rows(df: DataFrame) -> DataFrame:
        window_column = make_unique_name("window", df.columns)
        grouped = df.groupBy(
            day_column,
            table.window_start_ms(rollup).alias(window_column),
            *group_columns,
        )
        measures = map(aggregate_measure, table.spec.columns[1 + len(group_columns) :])
        merged = grouped.agg(F.min(table.time).alias(table.spec.time_column), *measures)
        return table.conform(merged.select(*map(quoted, table.spec.column_names)))

    table.rewrite(
        table.partitions() if days is None else map(table.partition, days), merge_rows
    )


def target_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rates partitioned by day and compact them to one row per service and window."""
    stored_rates = read_table(spark, data_dir, "stored_rollups").withColumn(
        "merged_rows", lit(1)
    )
    table = create_rate_table(stored_rates, TableColumn("merged_rows", "Int64"))
    compact(table, span_rate_config().rollup)
    table.reclaim()
    return table.read().select("day", "ts", "service", "cnt", "merged_rows")


def downsample(
    stored_rates: DataFrame,
    now: datetime,
    tiers: Sequence[tuple[int, int]] = DOWNSAMPLING_TIERS,
) -> DataFrame:
    """Downsample stored rates into coarser buckets as they age, preserving totals and peaks."""
    bucket_start = col("bucket_start")
    bucket_seconds = col("bucket_seconds")
    age_days = datediff(lit(now.date()), bucket_start.cast("date"))
    tier = coalesce(
        *(when(age_days <= days, seconds) for seconds, days in tiers), lit(DAY)
    )
    return (
        totals_per(stored_rates, RATE_WINDOW_SECONDS)
        .withColumn("bucket_seconds", tier)
        .groupBy(
            bucket_seconds,
            floor_to(to_epoch_ms(bucket_start), bucket_seconds * 1000).alias(
                "start_ms"
            ),
            "service",
        )
        .agg(F.sum("total").alias("total"), F.max("total").alias("peak_rate"))
        .select(
            bucket_seconds,
            from_epoch_ms("start_ms").alias("bucket_start"),
            "service",
            "total",
            (col("total") * RATE_WINDOW_SECONDS / bucket_seconds).alias("mean_rate"),
            "peak_rate",
        )
    )


def target_table_downsample(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write downsampled history, partitioned by bucket size, to retain it beyond the TTL."""
    return write_partitioned(
        downsample(read_table(spark, data_dir, "stored_rollups"), now),
        create_run_folder(spark, "history"),
        partition_by=["bucket_seconds"],
        sort_by=["service", desc("bucket_start")],
    )

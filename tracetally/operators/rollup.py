"""Event-time tumbling-window aggregation for batch and streaming DataFrames.

Event time is read from ``event_ms``. All aggregates are combined map-side before a single
shuffle, so even a hot key shuffles only one row per task and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from tracetally.functions.clock import HOUR, from_epoch_ms, to_local_timestamp
from tracetally.functions.integers import (
    WIDE_DECIMAL,
    divide_toward_zero,
    exact_sum,
    floor_to,
    to_long_checked,
    wide_sum,
)
from tracetally.plans.rollup_spec import (
    ALLOWED_LATENESS_SECONDS,
    UTC_OFFSET_HOURS,
    RollupSpec,
)

# Partial aggregate columns for the event count and the earliest event time.
EVENT_COUNT_COL = "_events"
_FIRST_MS_COL = "_first_ms"
_MIN_MAX_FUNCTIONS = {"max": F.max, "min": F.min}


def with_event_watermark(
    events: DataFrame, allowance_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Add ``event_time`` with a watermark delay of ``allowance_seconds``."""
    timestamped = events.withColumn("event_time", timestamp_millis("event_ms"))
    return timestamped.withWatermark("event_time", f"{allowance_seconds} seconds")


def tumble(
    events: DataFrame,
    window_seconds: int,
    keys: Sequence[str],
    *aggregates: Column,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Aggregate by key and epoch-aligned window into ``window_start`` (UTC), keys and aggregates.

    Batch queries return every window. Streaming queries emit each window once, after the
    watermark passes its end, and drop events that arrive for it later.
    """
    if events.isStreaming:
        events = with_event_watermark(events, allowance_seconds)
        window = F.window("event_time", f"{window_seconds} seconds")
        start_ms = unix_millis("window.start")
    else:
        # A numeric key is cheaper to hash and shuffle than Spark's window struct.
        events = events.filter(col("event_ms").isNotNull())
        window = floor_to("event_ms", window_seconds * 1000).alias("window")
        start_ms = col("window")
    aggregated = events.groupBy(window, *keys).agg(*aggregates)
    return aggregated.select(
        from_epoch_ms(start_ms).alias("window_start"), *aggregated.columns[1:]
    )


def first_seen(utc_offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Return a group's earliest event time as ``timestamp``, in table-local time to the second."""
    return to_local_timestamp(F.min("event_ms"), utc_offset_hours).alias("timestamp")


def aggregate_values(value: Column, method: str) -> Column:
    """Aggregate raw measures or a window's partial results using min, max or an exact sum."""
    return _MIN_MAX_FUNCTIONS.get(method, exact_sum)(value)


def aggregate_measure(spec: RollupSpec) -> Column:
    """Aggregate the measure column of ``spec`` using its configured method."""
    agg_func = _MIN_MAX_FUNCTIONS.get(
        spec.measure.method, wide_sum if spec.wide_sums else exact_sum
    )
    return _finalize_measure(agg_func(col(spec.measure.name)), spec)


def rollup(events: DataFrame, spec: RollupSpec, *extra_aggregates: Column) -> DataFrame:
    """Roll up events that have ``event_ms`` and the group and measure columns in ``spec``.

    The result contains ``window_start``, the group columns, ``timestamp``, the measure, and any
    ``extra_aggregates``.
    """
    return tumble(
        events,
        spec.window_seconds,
        spec.group_names,
        _timestamp_column(F.min("event_ms"), spec),
        aggregate_measure(spec),
        *extra_aggregates,
        allowance_seconds=spec.allowance_seconds,
    )


def partial_rollup(events: DataFrame, spec: RollupSpec, *keys: str) -> DataFrame:
    """Pre-aggregate a batch to one :func:`partial_schema` row per key, group and window.

    Partial aggregates can be merged losslessly. Their ``event_ms`` is the latest event time.
    """
    measure_name = spec.measure.name
    window = floor_to("event_ms", spec.window_seconds * 1000)
    partial_measure = _MIN_MAX_FUNCTIONS.get(spec.measure.method, wide_sum)(
        col(measure_name)
    )
    aggregated = events.groupBy(window.alias("_window"), *keys, *spec.group_names).agg(
        F.min("event_ms").alias(_FIRST_MS_COL),
        F.max("event_ms").alias("event_ms"),
        partial_measure.cast(WIDE_DECIMAL).alias(measure_name),
        count("*").alias(EVENT_COUNT_COL),
    )
    return aggregated.drop("_window")


def partial_schema(spec: RollupSpec) -> StructType:
    """Return the schema of a partial aggregate row."""
    group_ddl = "".join(f"`{name}` string, " for name in spec.group_names)
    aggregate_ddl = f"{_FIRST_MS_COL} bigint, event_ms bigint, `{spec.measure.name}` {WIDE_DECIMAL}, {EVENT_COUNT_COL} bigint"
    return StructType.fromDDL(group_ddl + aggregate_ddl)


def merge_partials(partials: DataFrame, spec: RollupSpec) -> DataFrame:
    """Merge partial aggregates into the equivalent :func:`rollup` result, plus an event count."""
    measure_name = spec.measure.name
    merged = tumble(
        partials,
        spec.window_seconds,
        spec.group_names,
        F.min(_FIRST_MS_COL).alias(_FIRST_MS_COL),
        _MIN_MAX_FUNCTIONS.get(spec.measure.method, F.sum)(measure_name).alias(
            measure_name
        ),
        F.sum(EVENT_COUNT_COL).alias(EVENT_COUNT_COL),
        allowance_seconds=spec.allowance_seconds,
    )
    return finalize_partials(merged, spec)


def finalize_partials(partials: DataFrame, spec: RollupSpec) -> DataFrame:
    """Compute ``timestamp`` and the final measure. Each input row must cover a whole window."""
    value = col(spec.measure.name)
    measure = _finalize_measure(
        value if spec.wide_sums else to_long_checked(value), spec
    )
    final_cols = {
        "timestamp": _timestamp_column(col(_FIRST_MS_COL), spec),
        spec.measure.name: measure,
    }
    return partials.withColumns(final_cols).drop(_FIRST_MS_COL)


def _timestamp_column(first_ms: Column, spec: RollupSpec) -> Column:
    if spec.keeps_milliseconds:
        return from_epoch_ms(first_ms + spec.utc_offset_hours * HOUR * 1000).alias(
            "timestamp"
        )
    return to_local_timestamp(first_ms, spec.utc_offset_hours).alias("timestamp")


def _finalize_measure(value: Column, spec: RollupSpec) -> Column:
    window_seconds = spec.window_seconds
    if spec.measure.method == "avg" and spec.wide_sums:
        value = value.cast(WIDE_DECIMAL)
        value = ((value - value % window_seconds) / window_seconds).cast(WIDE_DECIMAL)
    elif spec.measure.method == "avg":
        value = divide_toward_zero(value, window_seconds)
    return value.alias(spec.measure.name)

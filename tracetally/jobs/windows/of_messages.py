"""Rollups computed directly from trace messages, without an intermediate span table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tracetally.functions.attributes import SERVICE_KEY, get_last_entry
from tracetally.functions.clock import MINUTE, ns_to_ms
from tracetally.functions.integers import exact_sum
from tracetally.operators.rollup import first_seen, rollup, tumble
from tracetally.operators.spans import STATUS_ERROR, started
from tracetally.plans.rollup_spec import (
    RATE_WINDOW_SECONDS,
    GroupField,
    Measure,
    RollupSpec,
)
from tracetally.sinks.intake import Intake
from tracetally.sources.messages import JSON, PROTOBUF, decode, extract_span_starts
from tracetally.sources.otlp import (
    START_TIME_PROJECTION,
    Projection,
    explode_spans,
    explode_spans_with_valid_start,
)
from tracetally.sources.rejection import accepted
from tracetally.sources.span_records import SpanRecordReader, span_rate
from tracetally.sources.tables import read_table, read_trace_batches
from tracetally.storage import create_run_folder

ROLLOUT_LABELS = {"environment": "deployment.environment", "version": "service.version"}
ROUTE = "http.route"
STATUS = "http.status_code"
SIZE = "http.response_size"
HTTP_PROJECTION = Projection(
    ("start_time_unix_nano", "attributes"), (SERVICE_KEY, ROUTE, STATUS, SIZE)
)


def window_span_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans per service and minute, using the default measure of 1 per span."""
    spec = RollupSpec(
        MINUTE, Measure("span_count"), (GroupField("service", "$.service"),)
    )
    reader = SpanRecordReader(spec)
    spans = reader.of_batches(read_trace_batches(spark, data_dir, reader.projection))
    return rollup(spans.withColumn("event_ms", ns_to_ms("start_ns")), spec)


def count_by_resource(
    batches: DataFrame, labels: Mapping[str, str], window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Count spans and errors by window, service and the resource attributes in ``labels``."""
    return tumble(
        explode_spans(batches, labels=labels),
        window_seconds,
        ["service", *labels],
        F.count("*").alias("span_count"),
        count_if(col("span.status.code") == STATUS_ERROR).alias("errors"),
    )


def resource_attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans and errors per service, environment and version to monitor a rollout."""
    projection = Projection(("start_time_unix_nano", "status"))
    return count_by_resource(
        read_trace_batches(spark, data_dir, projection), ROLLOUT_LABELS
    )


def count_by_route(batches: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Count requests and sum response bytes per window, service, route and HTTP status.

    Attribute values are not coerced: a non-integer status or size is treated as 0.
    """

    def get_attribute(key: str, value_field: str) -> Column:
        return get_last_entry(col("span.attributes"), key)["value"][value_field]

    requests = explode_spans_with_valid_start(batches).withColumns(
        {
            "route": get_attribute(ROUTE, "string_value"),
            "http_status": coalesce(get_attribute(STATUS, "int_value"), lit(0)),
            "size": coalesce(get_attribute(SIZE, "int_value"), lit(0)),
        }
    )
    return tumble(
        requests.filter(col("route").isNotNull()),
        window_seconds,
        ["service", "route", "http_status"],
        F.count("*").alias("requests"),
        exact_sum(col("size")).alias("bytes"),
    )


def span_attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests and bytes per route and HTTP status from protobuf span attributes."""
    messages = read_table(spark, data_dir, "otlp_messages").select("payload")
    return count_by_route(accepted(decode(messages, PROTOBUF, HTTP_PROJECTION)))


def compute_combined_rate(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the per-service span rate across sources, with a ``<source>_spans`` count for each.

    The rate is derived from the combined count, so it is truncated to an integer only once.
    """
    tagged_sources = (
        spans.select("service", "start_ns", lit(name).alias("source"))
        for name, spans in sources.items()
    )
    counts = {f"{name}_spans": count_if(col("source") == name) for name in sources}
    windows = tumble(
        started(reduce(DataFrame.union, tagged_sources)),
        RATE_WINDOW_SECONDS,
        ["service"],
        first_seen(),
        *(count.alias(name) for name, count in counts.items()),
        span_rate(F.count("*")).alias("count"),
    )
    return windows.select("timestamp", "service", *counts, "count")


def mixed_encoding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined per-service span rate over protobuf, JSON and nested-column inputs."""
    folder = create_run_folder(spark, "mixed_rate")
    sources = {}
    for encoding, table in {
        PROTOBUF: "otlp_messages",
        JSON: "otlp_json_messages",
    }.items():
        spans = extract_span_starts(read_table(spark, data_dir, table), encoding)
        sources[encoding] = Intake(spans, folder / encoding).write()
    sources["nested"] = explode_spans(
        read_trace_batches(spark, data_dir, START_TIME_PROJECTION)
    )
    return compute_combined_rate(sources)

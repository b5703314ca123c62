"""Jobs over trace messages stored as nested columns. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from tracetally.functions.attributes import SERVICE_KEY, get_last_entry
from tracetally.functions.clock import from_epoch_ms, ns_to_ms
from tracetally.sources.otlp import (
    START_TIME_PROJECTION,
    Projection,
    get_service_name,
    spans_of,
    start_of,
    explode_spans_with_index,
)
from tracetally.sources.span_records import SPAN_WEIGHT
from tracetally.sources.tables import read_trace_batches
from tracetally.storage import resolve_job_folder


def explode_spans_with_positions(batches: DataFrame) -> DataFrame:
    """Explode batches to one row per span, with its resource, scope and span indexes."""
    resource_keys = ["batch_id", "resource_index"]
    start_ns = start_of(col("span"))
    return (
        _resources(batches)
        .withColumn("service", get_service_name(col("entry")))
        .select(
            *resource_keys,
            "service",
            posexplode("entry.scope_spans").alias("scope_index", "scope"),
        )
        .select(
            *resource_keys,
            "service",
            "scope_index",
            col("scope.scope.name").alias("scope_name"),
            posexplode("scope.spans").alias("span_index", "span"),
        )
        .filter(col("span").isNotNull())
        .select(
            *resource_keys,
            "scope_index",
            "span_index",
            "service",
            "scope_name",
            "span.span_id",
            col("span.name").alias("operation"),
            start_ns.alias("start_ns"),
            from_epoch_ms(ns_to_ms(start_ns)).alias("event_time"),
        )
    )


def trace_batch_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest trace batches to spans, each tagged with its service and event time."""
    projection = Projection(
        ("span_id", "name", "start_time_unix_nano"), scope_name=True
    )
    return explode_spans_with_positions(read_trace_batches(spark, data_dir, projection))


def resolve_services(batches: DataFrame) -> DataFrame:
    """Return one row per resource with its service name, lookup outcome and span count."""
    entry = col("entry")
    attributes = col("entry.resource.attributes")
    service_attribute = get_last_entry(attributes, SERVICE_KEY)
    outcome = (
        when(service_attribute.isNull(), "absent")
        .when(service_attribute["value"]["string_value"].isNull(), "not_string")
        .otherwise("named")
    )
    matches = F.filter(
        coalesce(attributes["key"], array()), lambda key: key == SERVICE_KEY
    )
    return _resources(batches).select(
        "batch_id",
        "resource_index",
        get_service_name(entry).alias("service"),
        outcome.alias("outcome"),
        size(matches).alias("matches"),
        size(spans_of(entry)).cast("long").alias("span_count"),
    )


def resource_service_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resource's service name is missing, overridden or invalid."""
    return resolve_services(read_trace_batches(spark, data_dir, START_TIME_PROJECTION))


def to_records(batches: DataFrame) -> DataFrame:
    """Return one row per span with its ``event_ms`` and a JSON record of its service and weight."""
    record = struct("service", lit(SPAN_WEIGHT).alias("count"))
    return explode_spans_with_index(batches, ["batch_id"]).select(
        "batch_id", "span_index", "service", to_json(record).alias("record"), "event_ms"
    )


def span_record_export(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Export one record per span as JSON Lines, then read back and return the exported data."""
    records = to_records(read_trace_batches(spark, data_dir, START_TIME_PROJECTION))
    export_path = resolve_job_folder(spark, "span_records", work_dir).path
    records.write.json(export_path)
    return spark.read.schema(records.schema).json(export_path)


def _resources(batches: DataFrame) -> DataFrame:
    entries = posexplode("resource_spans").alias("resource_index", "entry")
    return batches.select("batch_id", entries).filter(col("entry").isNotNull())

"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tracetally.sources.otlp import FULL_PROJECTION, Projection, struct_of
from tracetally.storage import iter_data_files, get_row_group_sizes

# Tables whose rows are far more expensive to decode than to read.
ENCODED_TABLES = (
    "otlp_messages",
    "otlp_json_messages",
    "collector_messages",
    "span_records",
    "events",
)
# Minimum uncompressed input size that justifies a separate task.
MIN_TASK_BYTES = 4 * 2**20

_MESSAGE_METADATA_SCHEMA = "message_id bigint, topic_partition int, topic_offset bigint, appended_at timestamp_ntz"


def trace_batch_schema(projection: Projection) -> StructType:
    """Return the ``trace_batches`` schema, pruned so scans read only the projected leaf fields."""
    return struct_of(
        batch_id=LongType(),
        received_at=TimestampNTZType(),
        resource_spans=projection.data_type,
    )


SCHEMAS = {
    "otlp_messages": f"{_MESSAGE_METADATA_SCHEMA}, payload binary",
    "otlp_json_messages": f"{_MESSAGE_METADATA_SCHEMA}, payload string",
    "collector_messages": f"{_MESSAGE_METADATA_SCHEMA}, payload binary",
    "trace_batches": trace_batch_schema(FULL_PROJECTION),
    "spans": """row_id bigint, trace_id string, span_id string, parent_span_id string,
        service string, host_name string, operation string, kind int, status_code int,
        start_ns bigint, end_ns bigint, attributes array<struct<key string, value string>>,
        received_at timestamp_ntz""",
    "span_records": "record_id bigint, event_ms bigint, received_at timestamp_ntz, body string",
    "rollup_configs": "config_id bigint, body string",
    "stored_rollups": "ts timestamp_ntz, service string, cnt bigint",
    "events": """event_id bigint, ts timestamp_ntz, user_id bigint, event_type string,
        value double, props string""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or with a pruned ``schema`` if given."""
    read_schema = _resolve_schema(name, schema)
    df = spark.read.schema(read_schema).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_if_needed(df, data_dir, name).select(*read_schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table as a stream, with its existing data as the first micro-batch.

    The table may be partitioned, and new partitions may be added at any time.
    """
    read_schema = _resolve_schema(name, schema)
    path = f"{data_dir}/{name}.parquet"
    relative_path = next(iter_data_files(spark, path), "").rpartition(
        f"/{name}.parquet"
    )[2]
    reader = spark.readStream.schema(read_schema)
    if any(f"/{column}=" in relative_path for column in read_schema.names):
        df = reader.parquet(path)
    else:
        # Use a glob: it can match a single file, whereas a plain stream path must be a folder.
        df = reader.parquet(f"{data_dir}/{{{name}.parquet}}", recursiveFileLookup=True)
    return _repartition_if_needed(df, data_dir, name).select(*read_schema.names)


def read_trace_batches(
    spark: SparkSession, data_dir: str, projection: Projection
) -> DataFrame:
    """Read the projected fields of ``trace_batches``."""
    return read_table(spark, data_dir, "trace_batches", trace_batch_schema(projection))


def _resolve_schema(name: str, schema: StructType | None) -> StructType:
    schema = schema or SCHEMAS[name]
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _repartition_if_needed(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition an encoded table if it has too few row groups to keep most cores busy.

    A scan cannot split a row group. Large tables already have enough row groups and are
    returned unchanged.
    """
    if name not in ENCODED_TABLES:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    row_group_sizes = get_row_group_sizes(
        spark, f"{data_dir}/{name}.parquet", enough=num_cores
    )
    num_partitions = min(num_cores, sum(row_group_sizes) // MIN_TASK_BYTES)
    if not row_group_sizes or num_partitions < 2 * len(row_group_sizes):
        return df
    return df.repartition(num_partitions, col("_metadata.row_index"))

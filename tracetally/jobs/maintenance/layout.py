"""Load stored rates into the target table's storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tracetally.plans.job_config import JobConfig, load_bundled_config, span_rate_config
from tracetally.plans.names import quoted
from tracetally.plans.sort_keys import SortKey
from tracetally.plans.table_spec import TableColumn, TableSpec
from tracetally.sinks.target import TargetTable
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder, create_run_folder


def create_rate_table(
    df: DataFrame, *extra_columns: TableColumn, shards: int = 1
) -> TargetTable:
    """Load ``df`` into a new table with ``ts``, ``service``, ``cnt`` and any extra columns."""
    spec = TableSpec(
        name="rates",
        columns=(
            TableColumn("ts", "DateTime64(6)"),
            TableColumn("service", "LowCardinality(String)"),
            TableColumn("cnt", "Int64"),
            *extra_columns,
        ),
        order_by=(SortKey("service"), SortKey("ts", descending=True)),
        ttl_days=span_rate_config().table.ttl_days,
        shards=shards,
    )
    table = TargetTable.create(create_run_folder(df.sparkSession, "warehouse"), spec)
    table.insert(df)
    return table


def target_table_load(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Idempotently load stored rates into the target table and summarize by day and service."""
    table = TargetTable.create(
        resolve_job_folder(spark, "warehouse", work_dir), span_rate_config().table
    )
    table.insert(read_table(spark, data_dir, "stored_rollups"), load_id="initial")
    return (
        table.read()
        .groupBy("day", "service")
        .agg(
            count("*").alias("row_count"),
            F.sum("count").alias("total"),
            F.max("timestamp").alias("newest"),
            F.min("timestamp").alias("oldest"),
        )
    )


def target_table_shards(
    spark: SparkSession, data_dir: str, shards: int = 8
) -> DataFrame:
    """Distribute the stored rates evenly across shards, regardless of key, and read them back."""
    table = create_rate_table(
        read_table(spark, data_dir, "stored_rollups"), shards=shards
    )
    return table.read(with_shard=True).select("shard", "ts", "service", "cnt")


def read_in_storage_order(table: TargetTable) -> DataFrame:
    """Return each row with its day partition and 1-based storage ``position`` in that partition.

    Files from one load are named in key-range order, so positions follow the sort key in a
    partition written by a single load. Offsets come from per-file row counts, which avoids
    re-sorting the rows.
    """
    day_column = table.spec.day_column
    row_struct = struct(*map(quoted, table.spec.column_names)).alias("row")
    with_metadata = table.read().select(
        day_column, "_metadata.file_path", "_metadata.row_index", row_struct
    )
    file_row_counts = with_metadata.groupBy(day_column, "file_path").count()
    row_offset = F.sum("count").over(
        Window.partitionBy(day_column).orderBy("file_path")
    ) - col("count")
    with_offsets = with_metadata.join(
        file_row_counts.select("file_path", row_offset.alias("earlier")), "file_path"
    )
    position = col("earlier") + col("row_index") + 1
    return with_offsets.select(day_column, position.alias("position"), "row.*")


def target_table_sort_expressions(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Write the stored rates using a config's sort expressions and return their storage order."""
    table_spec = (config or load_bundled_config("span_rate_by_hour")).table
    table = TargetTable.create(
        resolve_job_folder(spark, "warehouse", work_dir), table_spec
    )
    table.insert(read_table(spark, data_dir, "stored_rollups"), load_id="initial")
    return read_in_storage_order(table)

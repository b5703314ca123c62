"""Readers for corpus tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracetally.sources.tables import MIN_TASK_BYTES
from tracetally.storage import get_row_group_sizes


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if too few row groups would leave cores idle.

    A scan cannot split a row group. Tables with enough row groups, which includes any large
    table, are not repartitioned.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    row_group_sizes = get_row_group_sizes(
        spark, f"{data_dir}/documents.parquet", enough=num_cores
    )
    num_partitions = min(num_cores, sum(row_group_sizes) // MIN_TASK_BYTES)
    return (
        docs.repartition(num_partitions)
        if row_group_sizes and num_partitions >= 2 * len(row_group_sizes)
        else docs
    )

"""Trace-level sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from tracetally.operators.spans import labelled
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder


def is_sampled(one_in: int) -> Column:
    """Sample deterministically by trace ID hash, keeping traces complete without a shuffle."""
    return col("trace_id").isNotNull() & (pmod(xxhash64("trace_id"), lit(one_in)) == 0)


def sample_traces(spans: DataFrame, one_in: int) -> DataFrame:
    """Return all spans of the sampled traces, with their sampling weight."""
    return spans.filter(is_sampled(one_in)).withColumn("weight", lit(one_in))


def compute_sampling_accuracy(spans: DataFrame, one_in: int) -> DataFrame:
    """Compare each service's actual span count with the estimate from the sample."""
    sampled_count = count_if(is_sampled(one_in))
    return (
        labelled(spans)
        .filter(col("trace_id").isNotNull())
        .groupBy("service")
        .agg(
            count("*").alias("span_count"),
            sampled_count.alias("sampled_spans"),
            (sampled_count * one_in).alias("estimate"),
        )
    )


def sampled_span_counts(
    spark: SparkSession, data_dir: str, one_in: int = 10, work_dir: str = ""
) -> DataFrame:
    """Write a weighted sample of complete traces and report how well it estimates span counts."""
    spans = read_table(spark, data_dir, "spans")
    sample_traces(spans, one_in).write.parquet(
        resolve_job_folder(spark, "sampled_spans", work_dir).path
    )
    return compute_sampling_accuracy(spans, one_in)

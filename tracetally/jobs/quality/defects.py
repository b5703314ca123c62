"""Span-level data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, stack, when

from tracetally.functions.clock import to_epoch_us
from tracetally.functions.integers import divide_toward_zero
from tracetally.operators.spans import has_ids, labelled
from tracetally.operators.traces import split_traces_by_size
from tracetally.plans.rollup_spec import ALLOWED_LATENESS_SECONDS
from tracetally.sources.tables import read_table


def count_defects(
    spans: DataFrame, clock_tolerance_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count invalid or future timestamps, missing IDs, duplicates and orphans per service."""
    start, end = col("start_ns"), col("end_ns")
    max_start_us = to_epoch_us(col("received_at")) + clock_tolerance_seconds * 1_000_000
    row_checks = {
        "row_count": lit(True),
        "no_start": start.isNull() | (start <= 0),
        "bad_end": (start > 0) & (end.isNull() | (end < start)),
        "clock_ahead": (start > 0)
        & (divide_toward_zero(start - 1, 1000) >= max_start_us),
        "no_id": ~has_ids(),
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in row_checks.items()
    ]
    counts = labelled(spans).groupBy("service").agg(*count_exprs)
    for trace_spans in split_traces_by_size(spans):
        if trace_spans is not None:
            counts = counts.unionByName(
                _count_duplicates_and_orphans(trace_spans), allowMissingColumns=True
            )
    return counts.groupBy("service").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:])
    )


def _count_duplicates_and_orphans(spans: DataFrame) -> DataFrame:
    """Count duplicate (``repeated``) and ``orphaned`` rows per service and span ID.

    Each row references its own ID and its parent's. References are aggregated before comparison,
    so each ID has one row per service regardless of how many duplicates or children it has.
    """
    id_references = stack(
        lit(2), "span_id", "row_id", "parent_span_id", lit(None).cast("long")
    )
    first_row_id = F.min("own_row").over(Window.partitionBy("id", "trace_id"))
    return (
        spans.select("trace_id", "service", id_references.alias("id", "own_row"))
        .filter(col("id").isNotNull())
        .groupBy("id", "trace_id", "service")
        .agg(
            F.min("own_row").alias("own_row"),
            count("own_row").alias("copies"),
            count_if(col("own_row").isNull()).alias("children"),
        )
        .withColumn("first_row", first_row_id)
        .select(
            "service",
            expr("copies - int(own_row = first_row)").alias("repeated"),
            when(col("first_row").isNull(), col("children")).alias("orphaned"),
        )
    )


def span_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-service counts of span defects that distort rollups."""
    return count_defects(read_table(spark, data_dir, "spans"))

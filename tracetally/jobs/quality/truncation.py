"""Measure how much traffic goes unreported because stored rates are truncated to integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tracetally.operators.rollup import tumble
from tracetally.operators.spans import started
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.sources.span_records import SPAN_WEIGHT, span_rate
from tracetally.sources.tables import read_table


def compute_truncation_losses(
    spans: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Compare each service's total span weight with the weight its truncated rates represent.

    Low-traffic services lose the most: up to two spans in a 5-second window give a rate of 0.
    """
    rate = span_rate(col("spans"), window_seconds)
    return (
        tumble(started(spans), window_seconds, ["service"], count("*").alias("spans"))
        .groupBy("service")
        .agg(
            count("*").alias("windows"),
            count_if(rate == 0).alias("zero_windows"),
            (F.sum("spans") * SPAN_WEIGHT).alias("weight"),
            (F.sum(rate) * window_seconds).alias("shown_weight"),
        )
        .withColumn("lost_share", 1 - col("shown_weight") / col("weight"))
    )


def rate_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each service's stored rates understate its traffic."""
    return compute_truncation_losses(read_table(spark, data_dir, "spans"))

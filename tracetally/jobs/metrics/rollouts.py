"""Detect error rate regressions between concurrently running versions of a service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide

from tracetally.jobs.windows.of_messages import resource_attribute_rollup

# Versions with fewer errors than this are not flagged, as the score overstates significance.
MIN_ERRORS = 5
_COMPARISON_KEYS = ["window_start", "service", "environment"]


def compare_versions(version_counts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each version from ``span_count`` and ``errors`` per window, service and environment.

    Versions are compared only in windows where they overlap, so an outage that affects all of
    them equally does not penalize the one with more traffic at the time. ``score`` is the number
    of excess errors in standard deviations (the Cochran-Mantel-Haenszel statistic); it is null
    if every shared window has an error rate of either 0% or 100%.
    """
    totals = version_counts.groupBy(*_COMPARISON_KEYS).agg(
        F.sum("span_count").alias("all_spans"), F.sum("errors").alias("all_errors")
    )
    version_spans = col("span_count")
    total_spans = col("all_spans")
    error_rate = col("all_errors") / total_spans
    variance = (
        error_rate
        * (1 - error_rate)
        * version_spans
        * (total_spans - version_spans)
        / (total_spans - 1)
    )
    expected_errors = F.sum(error_rate * version_spans)
    is_regression = (col("score") > threshold) & (col("errors") >= MIN_ERRORS)
    return (
        version_counts.join(totals, _COMPARISON_KEYS)
        .filter(version_spans < total_spans)
        .groupBy("service", "environment", "version")
        .agg(
            F.sum(version_spans).alias("span_count"),
            F.sum("errors").alias("errors"),
            expected_errors.alias("expected_errors"),
            try_divide(F.sum("errors") - expected_errors, sqrt(F.sum(variance))).alias(
                "score"
            ),
        )
        .withColumn("regressed", coalesce(is_regression, lit(False)))
    )


def rollout_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions that fail significantly more than others in the same window and environment."""
    return compare_versions(resource_attribute_rollup(spark, data_dir))

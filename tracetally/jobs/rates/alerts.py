"""Detect activity gaps and traffic surges per service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, row_number

from tracetally.functions.clock import MINUTE, bucket_start, seconds
from tracetally.functions.integers import divide_toward_zero
from tracetally.operators.stored_rates import dated, newest_time, totals_per
from tracetally.sources.tables import read_table


def find_activity_gaps(
    rates: DataFrame, threshold_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a service's rows or after its last row.

    ``next_seen`` is null for a trailing gap. A qualifying gap cannot fit inside a threshold-sized
    bucket, so only each bucket's first and last timestamps are sorted rather than every row.
    """
    dated_rates = dated(rates)
    service_window = Window.partitionBy("service").orderBy("bucket")
    gap = coalesce("next_seen", newest_time(dated_rates)) - col("last_seen")
    return (
        dated_rates.withColumn("bucket", bucket_start("ts", threshold_seconds))
        .groupBy("service", "bucket")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .withColumn("next_seen", lead("first_seen").over(service_window))
        .withColumn("gap", gap)
        .filter(col("gap") > seconds(threshold_seconds))
        .withColumn("silent_seconds", divide_toward_zero("gap", seconds(1)))
        .select("service", "last_seen", "next_seen", "silent_seconds")
    )


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods longer than 30 minutes in which a service reported no data."""
    return find_activity_gaps(read_table(spark, data_dir, "stored_rollups"))


def find_surges(rates: DataFrame, factor: int = 3) -> DataFrame:
    """Find runs of consecutive minutes above ``factor`` times a service's active-minute mean."""
    service_window = Window.partitionBy("service")
    total = col("total").cast("decimal(19,0)")
    is_surge = total * count("*").over(service_window) > factor * F.sum(total).over(
        service_window
    )
    # Gaps and islands: minute minus rank is constant within a run, so it identifies the run.
    rank = row_number().over(service_window.orderBy("minute"))
    return (
        totals_per(rates, MINUTE, start="minute")
        .withColumn("is_high", is_surge)
        .filter("is_high")
        .withColumn("run", col("minute") - seconds(MINUTE) * rank)
        .groupBy("service", "run")
        .agg(
            F.min("minute").alias("episode_start"),
            count("*").cast("int").alias("minutes"),
            F.max("total").alias("peak"),
            F.sum("total").alias("total"),
        )
        .drop("run")
    )


def rate_surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes: consecutive minutes above three times a service's mean traffic."""
    return find_surges(read_table(spark, data_dir, "stored_rollups"))

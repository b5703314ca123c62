"""Time series and rankings for dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
)

from tracetally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    timestamp_literal,
    seconds,
)
from tracetally.operators.stored_rates import between, newest_time, totals_per
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.sources.tables import read_table

RETAINED_WEEK = (datetime(2025, 3, 8), datetime(2025, 3, 15))


def get_latest_rates(rates: DataFrame, num_windows: int = 12) -> DataFrame:
    """Return the rates for each service's latest ``num_windows`` windows.

    Rank before aggregating so each task shuffles only its own latest windows per service. There
    is roughly one stored row per window, so aggregating first would shuffle them all.
    """
    recency_window = Window.partitionBy("service").orderBy(desc("window_start"))
    return (
        rates.withColumn("window_start", bucket_start("ts", RATE_WINDOW_SECONDS))
        .withColumn("recency", dense_rank().over(recency_window))
        .filter(col("recency") <= num_windows)
        .groupBy("service", "recency", "window_start")
        .agg(F.min("ts").alias("first_seen"), F.sum("cnt").alias("rate"))
    )


def latest_rates_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 latest rates for each service."""
    return get_latest_rates(read_table(spark, data_dir, "stored_rollups"))


def fill_series(
    rates: DataFrame,
    since: datetime,
    until: datetime,
    bucket_seconds: int = 15 * MINUTE,
    smoothing_buckets: int = 4,
) -> DataFrame:
    """Build a zero-filled rate series with a trailing mean for each service seen in the period."""
    step = timedelta(seconds=bucket_seconds)
    if (
        any((bound - datetime(1970, 1, 1)) % step for bound in (since, until))
        or until <= since
    ):
        raise ValueError("the period must consist of whole epoch-aligned buckets")
    # One map per service, bounded in size by the number of buckets in the period.
    totals_by_bucket = map_from_entries(collect_list(struct("bucket_start", "total")))
    bucket_indices = sequence(lit(0), lit((until - since) // step - 1))
    trailing_window = (
        Window.partitionBy("service").orderBy("n").rowsBetween(1 - smoothing_buckets, 0)
    )
    return (
        totals_per(between(rates, since, until), bucket_seconds)
        .groupBy("service")
        .agg(totals_by_bucket.alias("known"))
        .withColumn("n", explode(bucket_indices))
        .withColumn(
            "bucket_start",
            timestamp_literal(since) + seconds(col("n") * bucket_seconds),
        )
        .withColumn("total", coalesce(try_element_at("known", "bucket_start"), lit(0)))
        .withColumn("rate", col("total") * RATE_WINDOW_SECONDS / bucket_seconds)
        .withColumn("smoothed_rate", avg("rate").over(trailing_window))
        .drop("known", "n")
    )


def rate_series_filled(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = RETAINED_WEEK,
) -> DataFrame:
    """Return a gap-filled, smoothed 15-minute series per service over the retained week."""
    return fill_series(read_table(spark, data_dir, "stored_rollups"), *period)


def find_busiest_services(rates: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` busiest services per hour, with their share of that hour's traffic."""
    hourly_totals = totals_per(rates, HOUR, start="hour_start")
    fleet_totals = hourly_totals.groupBy("hour_start").agg(
        F.sum("total").alias("fleet_total")
    )
    rank_window = Window.partitionBy("hour_start").orderBy(desc("total"), "service")
    return (
        hourly_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(fleet_totals, "hour_start")
        .withColumn("share", try_divide("total", "fleet_total"))
        .select("hour_start", "place", "service", "total", "share")
    )


def top_services_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest services per hour."""
    return find_busiest_services(read_table(spark, data_dir, "stored_rollups"))


def compare_day_over_day(rates: DataFrame) -> DataFrame:
    """Compare each hourly total with that of 24 hours earlier, treating a missing side as zero."""
    hour = col("hour_start")
    total = col("total")
    zero = lit(0).cast("long")
    current_and_shifted = stack(
        lit(2), hour, total, zero, hour + seconds(DAY), zero, total
    )
    return (
        totals_per(rates, HOUR, start="hour_start")
        .select(
            "service",
            current_and_shifted.alias("hour_start", "total", "previous_total"),
        )
        .filter(hour <= newest_time(rates))
        .groupBy("service", "hour_start")
        .agg(
            F.sum("total").alias("total"),
            F.sum("previous_total").alias("previous_total"),
        )
        .withColumn(
            "change", try_divide(total - col("previous_total"), "previous_total")
        )
    )


def rate_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's hourly traffic with the same hour on the previous day."""
    return compare_day_over_day(read_table(spark, data_dir, "stored_rollups"))

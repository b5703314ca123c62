"""Forecast each service's hourly traffic from its daily and weekly seasonality.

A forecast is the expected total for the day of the week multiplied by the hour's share of daily
traffic. Both are derived from sums of hourly totals, so all services are fitted at once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    get,
    greatest,
    least,
    lit,
    nvl,
    percentile,
    posexplode,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tracetally.functions.clock import HOUR, timestamp_literal, seconds
from tracetally.operators.stored_rates import between, totals_by, totals_per
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder, materialize

TRAINING_DAYS = (datetime(2025, 3, 1), datetime(2025, 3, 14))
# Hourly totals are capped at this multiple of the 75th percentile for that hour of the day, so
# that surges are not learned as seasonality.
SURGE_FACTOR = 1.5
# Weight given to each of the two adjacent hours when smoothing an hour's share.
NEIGHBOUR_WEIGHT = 0.1
# Weight of the prior, in days of observations, when shrinking a mean toward a broader one.
PRIOR_DAYS = 3
# A gap at the start or end of the training period is treated as a launch or decommissioning if
# the service would normally have had at least this many active hours during it.
SIGNIFICANT_GAP_HOURS = 12
_WORKDAYS, _WEEKEND = (0, 1, 2, 3, 4), (5, 6)


def fit_seasonality(
    stored_rates: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Fit 24 ``hour_shares`` and 7 ``day_totals`` per service seen in a range of whole days."""
    day = col("bucket_start").cast("date")
    service_stats = (
        _cap_surges(totals_per(between(stored_rates, since, until), HOUR))
        .groupBy("service")
        .agg(
            F.sum("total").alias("total"),
            totals_by(F.hour("bucket_start"), 24).alias("by_hour"),
            totals_by(F.weekday(day), 7).alias("by_weekday"),
            count("*").alias("active_hours"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    start = lit(since.date())
    end = lit(until.date() - timedelta(days=1))
    active_hours_per_day = col("active_hours") / (datediff("last_day", "first_day") + 1)
    has_enough_history = col("active_hours") >= SIGNIFICANT_GAP_HOURS

    def is_significant_gap(gap_days: Column) -> Column:
        return has_enough_history & (
            gap_days * active_hours_per_day >= SIGNIFICANT_GAP_HOURS
        )

    active_from = when(
        is_significant_gap(datediff("first_day", start)), col("first_day")
    ).otherwise(start)
    is_active = ~is_significant_gap(datediff(end, "last_day"))
    hour_shares = transform("by_hour", _smoothed_hour_share)
    day_totals = array(
        *(_smoothed_day_total(weekday) * is_active.cast("int") for weekday in range(7))
    )
    return service_stats.withColumn(
        "weekdays", transform(sequence(active_from, end), F.weekday)
    ).select(
        "service", hour_shares.alias("hour_shares"), day_totals.alias("day_totals")
    )


def _cap_surges(hourly_totals: DataFrame) -> DataFrame:
    hour_of_day_window = Window.partitionBy("service", F.hour("bucket_start"))
    p75 = percentile("total", 0.75).over(hour_of_day_window)
    return hourly_totals.withColumn("total", least("total", p75 * SURGE_FACTOR))


def _smoothed_hour_share(total: Column, hour: Column) -> Column:
    previous_total, next_total = (
        get("by_hour", (hour + offset) % 24) for offset in (23, 1)
    )
    smoothed = total + (previous_total + next_total - 2 * total) * NEIGHBOUR_WEIGHT
    return zeroifnull(try_divide(smoothed, "total"))


def _smoothed_day_total(weekday: int) -> Column:
    """Estimate a daily total by hierarchical shrinkage: all days, workday/weekend, day of week."""
    mean = col("total") / size("weekdays")
    for day_group in (_WEEKEND if weekday in _WEEKEND else _WORKDAYS, (weekday,)):
        total = sum(col("by_weekday")[day] for day in day_group)
        mean = (total + PRIOR_DAYS * mean) / (
            _count_matching_days(day_group) + PRIOR_DAYS
        )
    return mean


def _count_matching_days(weekdays: tuple[int, ...]) -> Column:
    return size(F.filter("weekdays", lambda day: day.isin(*weekdays)))


def forecast_day(model: DataFrame, day: datetime) -> DataFrame:
    """Return ``service``, ``hour_start`` and ``forecast`` for 24 hours from ``day`` (midnight)."""
    expected = col("share") * col("day_totals")[day.weekday()]
    return model.select("*", posexplode("hour_shares").alias("hour", "share")).select(
        "service",
        (timestamp_literal(day) + seconds(col("hour") * HOUR)).alias("hour_start"),
        greatest(expected, lit(0.0)).alias("forecast"),
    )


def rate_forecast(
    spark: SparkSession,
    data_dir: str,
    training_period: tuple[datetime, datetime] = TRAINING_DAYS,
    work_dir: str = "",
) -> DataFrame:
    """Fit and save the seasonality model, then return the next day's forecast and actuals."""
    stored_rates = read_table(spark, data_dir, "stored_rollups")
    day = training_period[1]
    model_folder = resolve_job_folder(spark, "forecast_model", work_dir)
    model = materialize(fit_seasonality(stored_rates, *training_period), model_folder)
    actuals = totals_per(
        between(stored_rates, day, day + timedelta(days=1)), HOUR, start="hour_start"
    )
    return (
        forecast_day(model, day)
        .join(actuals, ["service", "hour_start"], "left")
        .select(
            "service", "hour_start", nvl("total", lit(0)).alias("actual"), "forecast"
        )
    )

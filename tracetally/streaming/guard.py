"""Protect a stream's watermark from future-dated events caused by clock skew.

The watermark tracks the maximum event time and persists across restarts, so a single far-future
event would permanently close all windows up to its timestamp and stop the stream's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tracetally.functions.clock import to_epoch_ms

FUTURE_EVENTS_METRIC = "ahead"


def is_future_event(
    event_ms: Column, arrival_col: str, max_skew_seconds: int | None
) -> Column:
    """Flag events dated over ``max_skew_seconds`` after their arrival. None disables the check."""
    if max_skew_seconds is None:
        return lit(False)
    return (
        event_ms > to_epoch_ms(col(arrival_col)) + max_skew_seconds * 1000
    ).eqNullSafe(True)


def drop_future_events(
    events_df: DataFrame,
    event_ms: Column,
    arrival_col: str,
    max_skew_seconds: int | None,
) -> DataFrame:
    """Filter out future-dated events and report their count as the observed metric ``ahead``."""
    if max_skew_seconds is None:
        return events_df
    is_future = is_future_event(event_ms, arrival_col, max_skew_seconds)
    return events_df.observe(
        "clock", count_if(is_future).alias(FUTURE_EVENTS_METRIC)
    ).filter(~is_future)

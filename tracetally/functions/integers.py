"""Exact 64-bit integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    try_sum,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
WIDE_DECIMAL = "decimal(38,0)"
_WORD_BASE = 2**32


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a long; return null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def divide_toward_zero(value: Column | str, divisor: Column | int) -> Column:
    """Divide and truncate toward zero: -13 divided by 7 is -1."""
    return call_function("div", value, lit(divisor))


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(step))


def exact_sum(value: Column) -> Column:
    """Sum non-null longs, failing the job if and only if the final total overflows 64 bits.

    A plain sum wraps around or fails on a partial result, depending on the session's ANSI mode
    and on row order. Summing the high and low words separately avoids both and, unlike a
    decimal sum, keeps the aggregation on primitive longs.
    """
    high, low = _sum_high_low_words(value)
    return coalesce(when(high == 0, low), to_long_checked(wide_sum(value)))


def wide_sum(value: Column) -> Column:
    """Sum like :func:`exact_sum`, but return a decimal wide enough for any total."""
    high, low = _sum_high_low_words(value)
    return (
        high.cast("decimal(19,0)") * lit(_WORD_BASE).cast("decimal(10,0)") + low
    ).cast(WIDE_DECIMAL)


def to_long_checked(total: Column) -> Column:
    """Cast a decimal sum to long, failing the job on overflow."""
    return _raise_on_overflow(total.try_cast("long"))


def _sum_high_low_words(value: Column) -> list[Column]:
    return [
        _raise_on_overflow(try_sum(word))
        for word in (divide_toward_zero(value, _WORD_BASE), value % _WORD_BASE)
    ]


def _raise_on_overflow(total: Column) -> Column:
    return coalesce(total, raise_error("the sum of a window does not fit in 64 bits"))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``; return 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))

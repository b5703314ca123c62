"""Helpers for flagging and filtering invalid input rows.

Readers add a ``rejected`` column to every row. It is null for valid rows. For invalid rows it
holds the original input row and a ``reason``, so the raw payload of valid input is never
carried downstream of the reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

REJECTED_COLUMN = "rejected"


def build_rejected_column(columns: Iterable[Column | str], reason: Column) -> Column:
    """Build the ``rejected`` struct from ``columns`` and ``reason``; null if ``reason`` is null."""
    return when(reason.isNotNull(), struct(*columns, reason.alias("reason"))).alias(
        REJECTED_COLUMN
    )


def is_rejected() -> Column:
    """Return a predicate that matches rejected rows."""
    return col(REJECTED_COLUMN).isNotNull()


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``rejected`` column."""
    return df.filter(~is_rejected()).drop(REJECTED_COLUMN)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rejected input rows with their ``reason``."""
    return df.filter(is_rejected()).select(f"{REJECTED_COLUMN}.*")


def fail_on_rejected(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the job on the first rejected row."""
    error = raise_error(
        concat(lit("strict mode refuses its input: "), "rejected.reason")
    )
    validated_row = when(is_rejected(), error).otherwise(struct(*df.columns))
    # The generator blocks predicate pushdown, so later filters cannot drop a bad row unchecked.
    return df.select(inline(array(validated_row)))

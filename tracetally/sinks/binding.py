"""Rename and cast result columns to a table's schema. Values never wrap around or get clamped."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, raise_error, when

from tracetally.functions.clock import to_epoch_us, from_epoch_us
from tracetally.functions.integers import INTEGER_PATTERN, WIDE_DECIMAL, floor_to
from tracetally.plans.column_types import FLOAT, INTEGER, TIME, ColumnType
from tracetally.plans.errors import ConfigError
from tracetally.plans.names import quoted
from tracetally.plans.table_spec import TableSpec

_DIGITS_PATTERN = r"\A[0-9]+\z"
_MICROSECOND_DIGITS = 6


def named(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename the columns of ``df`` by position to match the table."""
    if len(df.columns) != len(spec.columns):
        raise ConfigError(
            "columns",
            f"table {spec.name} has {len(spec.columns)} columns, the rows {len(df.columns)}",
        )
    return df.toDF(*spec.column_names)


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast ``df`` to the table's schema. A value that cannot be cast fails the job."""
    df, columns = named(df, spec), []
    for column, (name, source_type) in zip(spec.columns, df.dtypes):
        value = _converted(name, source_type, column.stored_as)
        if _cast_may_fail(source_type, column.stored_as):
            value = coalesce(
                value, raise_error(f"a value does not fit {name} {column.type}")
            )
        columns.append(value.alias(name))
    return df.select(*columns)


def can_cast_to_schema(df: DataFrame, spec: TableSpec) -> Column | None:
    """Return a predicate for rows that can be cast to the schema, or None if no cast can fail.

    ``df`` must already have the table's column names; see :func:`named`.
    """
    conditions = [
        _converted(name, source_type, column.stored_as).isNotNull()
        for column, (name, source_type) in zip(spec.columns, df.dtypes)
        if _cast_may_fail(source_type, column.stored_as)
    ]
    return reduce(and_, conditions) if conditions else None


def _cast_may_fail(source_type: str, target_type: ColumnType) -> bool:
    if target_type.kind == INTEGER:
        return source_type not in ("int", "bigint") or target_type.lowest > -(2**63)
    return target_type.kind == FLOAT and source_type == "string"


def _converted(name: str, source_type: str, target_type: ColumnType) -> Column:
    """Cast a column to ``target_type``, returning null for invalid or out-of-range values."""
    value = col(quoted(name))
    if target_type.kind == TIME and target_type.digits < _MICROSECOND_DIGITS:
        resolution_us = 10 ** (_MICROSECOND_DIGITS - target_type.digits)
        return from_epoch_us(
            floor_to(to_epoch_us(value.cast(target_type.spark_type)), resolution_us)
        )
    if target_type.kind == INTEGER and _cast_may_fail(source_type, target_type):
        if source_type == "string":
            pattern = INTEGER_PATTERN if target_type.lowest else _DIGITS_PATTERN
            value = when(value.rlike(pattern), value.try_cast(WIDE_DECIMAL))
        value = when(
            value.between(Decimal(target_type.lowest), Decimal(target_type.highest)),
            value,
        )
    return value.try_cast(target_type.spark_type)

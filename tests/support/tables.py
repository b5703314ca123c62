"""Helpers for reading and writing tables without Spark, and for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tracetally.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1)
NS_PER_SECOND = 1_000_000_000


def to_epoch_ns(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def ms_to_datetime(milliseconds: int) -> datetime:
    return EPOCH + timedelta(milliseconds=milliseconds)


def floor_time(timestamp: datetime, seconds: int) -> datetime:
    return timestamp - (timestamp - EPOCH) % timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = SCHEMAS[name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(directory: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sorted(to_tuples(result), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Like :func:`assert_same_rows`, but also compare column names and types."""
    table = result.toArrow()
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in t.schema] for t in (table, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} is not {expected_columns}"
    assert_same_rows(table, to_tuples(expected))

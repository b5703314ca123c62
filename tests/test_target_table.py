"""Tests for target table layout, maintenance and crash recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, timestamp_seconds

from tests.support.plans import get_query_plan
from tests.support.tables import make_dataframe, to_tuples
from tracetally import ConfigError, Measure, TableColumn, TargetTable, span_rate_config
from tracetally.jobs.maintenance.ageing import compact, expire
from tracetally.session import overriding
from tracetally.sinks.partitioned import ConcurrentWriteError
from tracetally.storage import ManagedFolder

SPEC = span_rate_config().table
RATE = span_rate_config().rollup
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def march_datetime(day: int, hour: int = 0, second: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, 0, second)


def rates(spark, *rows: tuple):
    columns = ("ts", "service", "cnt")
    return make_dataframe(
        spark, "stored_rollups", [dict(zip(columns, row)) for row in rows]
    )


def content(table: TargetTable) -> list[tuple]:
    """Reopen the table and return its sorted rows, as another process would see them."""
    return sorted(to_tuples(TargetTable.open(table.folder).rows()))


def files(table: TargetTable, day: str = "*") -> set[Path]:
    return set(Path(table.folder.path).glob(f"day={day}/**/*.parquet"))


@contextmanager
def crashing_at(day: str) -> Iterator[None]:
    """Simulate a crash when committing the given day's partition."""
    original_move = ManagedFolder.move_to

    def move_or_fail(self, target):
        if f"day={day}" in target.path:
            raise OSError("made-up crash")
        return original_move(self, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(ManagedFolder, "move_to", move_or_fail)
        yield


@pytest.fixture
def table(folder) -> TargetTable:
    return TargetTable.create(folder, SPEC)


def test_files_are_partitioned_by_day_and_sorted_by_service_then_time_desc(
    spark, table
):
    times = [
        march_datetime(1, second=n).replace(microsecond=900_000) for n in (2, 9, 5)
    ]
    table.insert(
        rates(
            spark,
            *((t, s, 1) for t in times for s in "ba"),
            (march_datetime(2), "a", 1),
        )
    )
    [path] = files(table, "2025-03-01")
    stored = pq.ParquetFile(path).read()
    assert stored.column_names == ["timestamp", "service", "count"]
    assert to_tuples(stored) == [
        (march_datetime(1, second=n), s, 1) for s in "ab" for n in (9, 5, 2)
    ]


def test_create_preserves_existing_table_and_rejects_schema_mismatch(
    spark, folder, table
):
    table.insert(rates(spark, (march_datetime(1), "a", 1)))
    assert content(TargetTable.create(folder, SPEC)) == [(march_datetime(1), "a", 1)]
    extended_spec = replace(
        SPEC, columns=(*SPEC.columns, TableColumn("spare", "Int64"))
    )
    with pytest.raises(ConfigError, match="other columns"):
        TargetTable.create(folder, extended_spec)


def test_insert_rejects_column_count_mismatch(spark, table):
    with pytest.raises(ConfigError, match="3 columns, the rows 2"):
        table.insert(rates(spark, (march_datetime(1), "a", 1)).drop("cnt"))


def test_retry_completes_interrupted_load_without_duplicates(spark, table):
    rows = [(march_datetime(1), "a", 1), (march_datetime(2), "a", 1)]
    with crashing_at("2025-03-02"):
        table.insert(rates(spark, *rows), "load")
    table.insert(rates(spark, *rows), "load")
    assert content(table) == rows
    compact(table, RATE)
    table.reclaim()
    table.insert(rates(spark, *rows), "load")
    assert content(table) == rows


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_task_retry_writes_each_row_exactly_once(spark, folder, adaptive):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rows = [(march_datetime(1), "a", number) for number in range(500)]
    source_df = rates(spark, *rows)
    table = TargetTable.create(folder, replace(SPEC, shards=4))
    with overriding(spark, {"spark.sql.adaptive.enabled": adaptive}):
        table.insert(source_df.mapInArrow(fail_once, source_df.schema))
    assert content(table) == rows


def test_interrupted_compaction_preserves_totals(spark, table):
    table.insert(
        rates(
            spark,
            *((march_datetime(d, second=s), "a", 2) for d in (1, 2) for s in (3, 1)),
        )
    )
    with crashing_at("2025-03-02"):
        compact(table, RATE)
    assert [count for *_, count in content(table)] == [4, 2, 2]
    compact(table, RATE)
    assert content(table) == [
        (march_datetime(1, second=1), "a", 4),
        (march_datetime(2, second=1), "a", 4),
    ]


def test_compaction_applies_configured_aggregation_to_selected_days(spark, table):
    table.insert(
        rates(spark, *((march_datetime(day), "a", n) for day in (1, 2) for n in (3, 7)))
    )
    compact(
        table, replace(RATE, measure=Measure("peak", method="max")), [date(2025, 3, 1)]
    )
    assert [count for *_, count in content(table)] == [7, 3, 7]


def test_compaction_aligns_windows_in_utc_not_table_time_zone(spark, table):
    table.insert(
        rates(spark, *((march_datetime(1, hour), "a", 1) for hour in (7, 8, 9)))
    )
    compact(table, replace(RATE, window_seconds=86_400))
    assert content(table) == [
        (march_datetime(1, 7), "a", 1),
        (march_datetime(1, 8), "a", 2),
    ]


def test_compaction_preserves_integer_group_keys(spark, folder):
    time_col, _, count_col = SPEC.columns
    spec = replace(
        SPEC, columns=(time_col, TableColumn("status", "Int64"), count_col), order_by=()
    )
    table = TargetTable.create(folder, spec)
    table.insert(
        rates(
            spark, *((march_datetime(1), status, 1) for status in ("200", "200", "500"))
        )
    )
    compact(table, RATE)
    assert content(table) == [(march_datetime(1), 200, 2), (march_datetime(1), 500, 1)]


def test_rewrite_aborts_on_concurrent_insert(spark, table):
    def insert_concurrently(df):
        TargetTable.open(table.folder).insert(rates(spark, (march_datetime(1), "b", 1)))
        return df

    table.insert(rates(spark, (march_datetime(1), "a", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(table.partitions(), insert_concurrently)
    assert content(table) == [(march_datetime(1), "a", 1), (march_datetime(1), "b", 1)]


def test_expire_drops_old_partitions_and_rewrites_only_cutoff_partition(spark, table):
    retained_rows = [
        (march_datetime(8, 6, second=1), "a", 1),
        (march_datetime(9), "a", 1),
        (march_datetime(30), "a", 1),
    ]
    table.insert(
        rates(
            spark,
            (datetime(1970, 1, 1), "a", 1),
            (march_datetime(8, 6), "a", 1),
            *retained_rows,
        )
    )
    unexpired_files = files(table, "2025-03-09")
    expire(table, now=march_datetime(15, 6))
    table.reclaim()
    assert content(table) == retained_rows
    assert (
        not files(table, "1970-01-01") and files(table, "2025-03-09") == unexpired_files
    )
    paths_after_expiry = set(Path(table.folder.path).rglob("*"))
    expire(table, now=march_datetime(15, 6))
    assert set(Path(table.folder.path).rglob("*")) == paths_after_expiry


def test_files_from_previous_runs_are_listed_for_cleanup_but_not_deleted(spark, table):
    table.insert(rates(spark, (march_datetime(1), "a", 1)))
    [data_file] = files(table)
    reopened_table = TargetTable.open(table.folder)
    expire(reopened_table, now=march_datetime(20))
    reopened_table.reclaim()
    assert content(table) == [] and data_file.exists()
    assert [data_file.is_relative_to(path) for path in reopened_table.superseded()] == [
        True
    ]


def test_upsert_replaces_whole_windows_and_leaves_other_partitions_unchanged(
    spark, table
):
    unaffected_rows = [
        (march_datetime(1), "a", 1),
        (march_datetime(2), "b", 1),
        (march_datetime(2, second=5), "a", 1),
    ]
    table.insert(
        rates(
            spark,
            *unaffected_rows,
            (march_datetime(2), "a", 1),
            (march_datetime(2, second=4), "a", 1),
        )
    )
    unaffected_files = files(table, "2025-03-01")
    updates = [(march_datetime(2, second=2), "a", 9), (march_datetime(3), "a", 9)]
    for _ in range(2):
        table.upsert(rates(spark, *updates), RATE)
        assert content(table) == sorted(unaffected_rows + updates)
    assert files(table, "2025-03-01") == unaffected_files


def test_upsert_matches_existing_row_in_window_spanning_midnight(spark, table):
    previous_row = (march_datetime(1, 7), "a", 1)
    next_row = (march_datetime(2, 8), "a", 1)
    table.insert(rates(spark, previous_row, (march_datetime(2, 7), "a", 1), next_row))
    table.upsert(
        rates(spark, (march_datetime(1, 8), "a", 9)),
        replace(RATE, window_seconds=86_400),
    )
    assert content(table) == [previous_row, (march_datetime(1, 8), "a", 9), next_row]


def test_direct_parquet_read_fails_rather_than_returning_stale_rows(spark, table):
    def read_parquet(*paths: str) -> list[tuple]:
        reader = spark.read.option("basePath", table.folder.path)
        return sorted(to_tuples(reader.parquet(*paths).select(*SPEC.column_names)))

    rows = [(march_datetime(1), "a", 1), (march_datetime(9), "a", 1)]
    for _ in range(2):
        table.upsert(rates(spark, *rows), RATE)
        table.reclaim()
        assert read_parquet(table.folder.path) == rows
    reopened_table = TargetTable.open(table.folder)
    for operation in (
        lambda: expire(reopened_table, march_datetime(10)),
        lambda: compact(reopened_table, RATE),
    ):
        operation()
        reopened_table.reclaim()
        assert read_parquet(*reopened_table.current()) == content(table) == rows[1:]
        with pytest.raises(Exception, match="old-rows-here"):
            read_parquet(table.folder.path)
        with pytest.raises(duckdb.Error, match="old-rows-here"):
            duckdb.read_parquet(f"{table.folder.path}/**/*.parquet").fetchall()


def test_files_in_partition_have_non_overlapping_sort_key_ranges(spark, table):
    rows = [
        (march_datetime(1, n % 24, n % 59), f"s{n % 3 and n % 97}", n)
        for n in range(3000)
    ]
    with overriding(
        spark, {"spark.sql.adaptive.enabled": "false", SHUFFLE_PARTITIONS: "8"}
    ):
        table.insert(rates(spark, *rows))
    rows_by_file = [
        to_tuples(pq.ParquetFile(path).read()) for path in sorted(files(table))
    ]
    sort_keys = [
        (service, march_datetime(2) - time)
        for file_rows in rows_by_file
        for time, service, _ in file_rows
    ]
    assert len(rows_by_file) == 8 and max(map(len, rows_by_file)) < 600
    assert all(a <= b for a, b in pairwise(sort_keys))


def test_range_partitioning_is_skipped_only_for_known_small_loads(spark, table):
    def is_range_partitioned(ids_df) -> bool:
        time_col = timestamp_seconds("id").cast("timestamp_ntz")
        df = ids_df.select(time_col, col("id").cast("string").alias("service"), "id")
        return "rangepartitioning" in get_query_plan(table._dealt(table.conform(df)))

    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert not is_range_partitioned(spark.range(1000))
    assert is_range_partitioned(spark.range(10**7))
    assert is_range_partitioned(unknown_size_df)

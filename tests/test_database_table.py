"""Tests for the DDL and insert blocks of the database sink. No connection is opened."""

from __future__ import annotations

import pytest

from tests.support.builders import BASE_TIME, make_config_json
from tests.support.tables import make_dataframe, to_tuples
from tracetally import ConfigError, JobConfig
from tracetally.sinks import database
from tracetally.sinks.database import DEDUPLICATION_TOKEN_PROPERTY, DatabaseTable


def table(**db: object) -> DatabaseTable:
    config = JobConfig.from_json(make_config_json(**{"host": "db.invalid:8123", **db}))
    return DatabaseTable(config.table, config.connection, writers=3)


def test_single_server_ddl_creates_one_table():
    [statement] = table(orderBy=["group0", "-timestamp"]).create_statements()
    assert statement.splitlines() == [
        "CREATE TABLE IF NOT EXISTS default.made_up"
        " (timestamp DateTime, group0 LowCardinality(String), amount Int64)",
        "ENGINE = MergeTree",
        "PARTITION BY toDate(timestamp)",
        "ORDER BY (group0, -toUnixTimestamp(timestamp))",
        "TTL toDateTime(timestamp) + INTERVAL 7 DAY DELETE",
        "SETTINGS index_granularity = 1024, non_replicated_deduplication_window = 1000",
    ]


def test_cluster_ddl_creates_replicated_and_distributed_tables():
    local_ddl, distributed_ddl = table(
        cluster="ring", database="metrics"
    ).create_statements()
    assert local_ddl.startswith(
        "CREATE TABLE IF NOT EXISTS metrics.made_up_local ON CLUSTER ring ("
    )
    assert "ENGINE = ReplicatedMergeTree" in local_ddl
    assert distributed_ddl.splitlines() == [
        "CREATE TABLE IF NOT EXISTS metrics.made_up ON CLUSTER ring AS metrics.made_up_local",
        "ENGINE = Distributed(ring, metrics, made_up_local, cityHash64(timestamp, group0, amount))",
    ]


@pytest.mark.parametrize(
    "db",
    [{"host": ""}, {"cluster": "x' --"}, {"database": "a;b"}, {"orderBy": ["-group0"]}],
)
def test_rejects_unsafe_or_invalid_config(db):
    with pytest.raises(ConfigError):
        table(**db).create_statements()


def test_quotes_special_identifiers_and_preserves_sort_expressions():
    [statement] = table(
        table="a-`b", orderBy=["-toStartOfHour(timestamp)"]
    ).create_statements()
    assert "default.`a-\\`b` (" in statement
    assert "ORDER BY (-toUnixTimestamp(toStartOfHour(timestamp)))" in statement


def test_deduplication_tokens_are_deterministic_and_unique_per_load(spark, monkeypatch):
    def collect_blocks(
        rows: list[dict], num_partitions: int, load_id: str
    ) -> dict[str, list]:
        blocks = table().blocks(
            make_dataframe(spark, "stored_rollups", rows).repartition(num_partitions),
            load_id,
        )
        return {token: to_tuples(block_df) for token, block_df in blocks.items()}

    monkeypatch.setattr(database, "ROWS_PER_INSERT", 20)
    rows = [{"ts": BASE_TIME, "service": f"s{n % 7}", "cnt": n} for n in range(50)]
    first_load = collect_blocks(rows, 1, "a")
    assert (
        first_load == collect_blocks(rows[::-1], 4, "a")
        and sum(map(len, first_load.values())) == 50
    )
    assert (
        len(first_load) == 3
        and not first_load.keys() & collect_blocks(rows, 1, "b").keys()
    )
    assert table().insert_options("a-0")[DEDUPLICATION_TOKEN_PROPERTY] == "a-0"

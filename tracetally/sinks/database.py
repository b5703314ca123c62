"""JDBC sink that writes a rollup to a table on a ClickHouse server or cluster.

The ClickHouse JDBC jar must be on Spark's classpath.
"""

from __future__ import annotations

import math
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tracetally.plans.column_types import TEXT, TIME
from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import Connection
from tracetally.plans.names import quoted
from tracetally.plans.sort_keys import SortKey
from tracetally.plans.table_spec import TableSpec
from tracetally.sinks.binding import cast_to_schema
from tracetally.storage import cached

# DDL for the local table that stores the rows and the Distributed table over its shards.
# Sharding on a full-row hash avoids skew from hot groups and routes retries to the same shard.
_LOCAL_TABLE_DDL = """\
CREATE TABLE IF NOT EXISTS {table}{on_cluster} ({columns})
ENGINE = {engine}
PARTITION BY toDate({time})
ORDER BY ({order}){ttl}
SETTINGS index_granularity = 1024, {deduplication} = 1000"""
_DISTRIBUTED_TABLE_DDL = """\
CREATE TABLE IF NOT EXISTS {database}.{name} ON CLUSTER {cluster} AS {database}.{storage}
ENGINE = Distributed({cluster}, {database}, {storage}, cityHash64({columns}))"""

ROWS_PER_INSERT = 100_000
# Connection property that identifies an insert. The server drops inserts with a repeated token.
DEDUPLICATION_TOKEN_PROPERTY = "clickhouse_setting_insert_deduplication_token"
_UNQUOTED_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class DatabaseTable:
    """ClickHouse counterpart of ``TargetTable``, with up to ``writers`` concurrent connections."""

    def __init__(self, spec: TableSpec, connection: Connection, writers: int = 8):
        if not connection.host:
            raise ConfigError("table", "db.host is needed to write to a database")
        for name in filter(None, (connection.database, connection.cluster)):
            if not _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(name):
                raise ConfigError("table", f"{name!r} is not a plain identifier")
        self.spec = spec
        self.connection = connection
        self.writers = writers

    @property
    def storage_name(self) -> str:
        """The local table name. On a cluster, the Distributed table takes the unsuffixed name."""
        return _quote_identifier(
            self.spec.name + ("_local" if self.connection.cluster else "")
        )

    def create_statements(self) -> list[str]:
        """Return the DDL statements that create the table if it does not exist."""
        spec = self.spec
        cluster = self.connection.cluster
        database = self.connection.database
        time_col = _quote_identifier(spec.time_column)
        ttl_clause = (
            f"\nTTL toDateTime({time_col}) + INTERVAL {spec.ttl_days} DAY DELETE"
        )
        local_ddl = _LOCAL_TABLE_DDL.format(
            table=f"{database}.{self.storage_name}",
            on_cluster=f" ON CLUSTER {cluster}" if cluster else "",
            columns=", ".join(
                f"{_quote_identifier(c.name)} {c.type}" for c in spec.columns
            ),
            engine="ReplicatedMergeTree" if cluster else "MergeTree",
            time=time_col,
            order=", ".join(map(self._sort_expression, spec.order_by)) or "tuple()",
            ttl="" if spec.ttl_days is None else ttl_clause,
            deduplication=f"{'' if cluster else 'non_'}replicated_deduplication_window",
        )
        if not cluster:
            return [local_ddl]
        distributed_ddl = _DISTRIBUTED_TABLE_DDL.format(
            cluster=cluster,
            database=database,
            name=_quote_identifier(spec.name),
            storage=self.storage_name,
            columns=", ".join(map(_quote_identifier, spec.column_names)),
        )
        return [local_ddl, distributed_ddl]

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist.

        Each DDL statement runs as the ``sessionInitStatement`` of a single-row JDBC read.
        """
        for statement in self.create_statements():
            options = self.jdbc_options(
                query="SELECT 1 AS done", sessionInitStatement=statement
            )
            spark.read.format("jdbc").options(**options).load().first()

    def blocks(self, rows: DataFrame, load_id: str) -> dict[str, DataFrame]:
        """Split rows into insert blocks, keyed by the deduplication token ``<load_id>-<index>``.

        The split is deterministic, so a replayed micro-batch is deduplicated. Identical rows
        from a different load, such as a second job instance's, are still appended.
        """
        typed_df = cast_to_schema(rows, self.spec)
        columns = list(map(quoted, self.spec.column_names))
        num_blocks = math.ceil(typed_df.count() / ROWS_PER_INSERT)
        block_dfs = (
            typed_df.filter(pmod(F.hash(*columns), num_blocks) == i)
            for i in range(num_blocks)
        )
        return {
            f"{load_id}-{i}": block_df.repartition(1).sortWithinPartitions(*columns)
            for i, block_df in enumerate(block_dfs)
        }

    def insert(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows, matching columns by position. Idempotent for a given ``load_id``."""

        @inheritable_thread_target(rows.sparkSession)
        def write_block(token: str, block_df: DataFrame) -> None:
            block_df.write.format("jdbc").options(**self.insert_options(token)).mode(
                "append"
            ).save()

        with cached(rows), ThreadPoolExecutor(self.writers) as pool:
            blocks = self.blocks(rows, load_id or uuid.uuid4().hex)
            list(pool.map(write_block, blocks, blocks.values()))

    def insert_options(self, token: str) -> dict[str, str]:
        """Return JDBC options that write a block in a single batch.

        A second batch with the same token would be dropped as a duplicate.
        """
        table = _quote_identifier(self.spec.name)
        options = self.jdbc_options(
            dbtable=table, batchsize=str(2**31 - 1), isolationLevel="NONE"
        )
        return options | {DEDUPLICATION_TOKEN_PROPERTY: token}

    def jdbc_options(self, **extra_options: str) -> dict[str, str]:
        """Return the Spark JDBC options for this connection."""
        connection = self.connection
        url = f"jdbc:clickhouse://{connection.host}/{connection.database}"
        return {
            "url": url,
            "user": connection.username,
            "password": connection.password,
            **extra_options,
        }

    def _sort_expression(self, key: SortKey) -> str:
        """Render a sort key. Descending order uses negation, so it needs a number or timestamp."""
        column_kinds = self.spec.column_kinds
        sql = (
            _quote_identifier(key.expression)
            if key.expression in column_kinds
            else key.expression
        )
        if not key.descending:
            return sql
        kind, _ = key.in_spark_sql(column_kinds)
        if kind == TEXT:
            raise ConfigError("table", f"the database cannot sort {sql} descending")
        return f"-toUnixTimestamp({sql})" if kind == TIME else f"-{sql}"


def _quote_identifier(name: str) -> str:
    return (
        name
        if _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(name)
        else "`" + re.sub(r"[`\\]", r"\\\g<0>", name) + "`"
    )

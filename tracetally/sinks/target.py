"""The target table of a rollup, stored as Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, explode, expr, lit, sequence, struct
from pyspark.sql.types import StringType, StructField, StructType

from tracetally.functions.clock import (
    HOUR,
    to_epoch_ms,
    from_epoch_ms,
    timestamp_literal,
)
from tracetally.functions.integers import floor_to
from tracetally.plans.errors import ConfigError
from tracetally.plans.names import quoted
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.plans.table_spec import TableSpec
from tracetally.session import is_aqe_enabled
from tracetally.sinks.binding import cast_to_schema, can_cast_to_schema, named
from tracetally.sinks.loads import LoadTables
from tracetally.sinks.partitioned import PartitionedTable
from tracetally.storage import (
    Folder,
    cached,
    estimate_size_bytes,
    materialize,
    scratch_folder,
)

TABLE_SPEC_FILE = "_table.json"
SMALL_LOAD_BYTES = 8 * 2**20


class TargetTable(PartitionedTable):
    """A table with a declared schema, daily partitions, a sort order and a TTL.

    Use :meth:`create` or :meth:`open` to get an instance; the spec is stored with the table. Rows
    that cannot be cast to the schema are quarantined (see :meth:`misfits`), or fail the write in
    ``strict`` mode.
    """

    def __init__(self, folder: Folder, spec: TableSpec, strict: bool = False):
        columns_ddl = "".join(
            f"{quoted(c.name)} {c.stored_as.spark_type}, " for c in spec.columns
        )
        sort_order = [
            (desc if key.descending else asc)(
                expr(key.in_spark_sql(spec.column_kinds)[1])
            )
            for key in spec.order_by
        ]
        schema = StructType.fromDDL(f"{columns_ddl}{spec.day_column} date")
        super().__init__(folder, schema, [spec.day_column], sort_order, spec.shards)
        self.spec = spec
        self.strict = strict
        self.time = col(quoted(spec.time_column))
        self._misfits = LoadTables(
            Folder(folder.spark, f"{folder.path}_misfits"), "outcome"
        )

    @classmethod
    def create(
        cls, warehouse: Folder, spec: TableSpec, strict: bool = False
    ) -> TargetTable:
        """Create the table in ``warehouse`` if absent. An existing table is left unchanged."""
        folder = warehouse / spec.folder_name
        stored_spec = TableSpec.from_json(
            folder.remember(TABLE_SPEC_FILE, spec.to_json())
        )
        if stored_spec.columns != spec.columns:
            raise ConfigError("table", f"{folder.path} exists with other columns")
        return cls(folder, stored_spec, strict)

    @classmethod
    def open(cls, folder: Folder) -> TargetTable:
        """Open the existing table located at ``folder``."""
        if not (folder / TABLE_SPEC_FILE).exists():
            raise FileNotFoundError(f"{folder.path} holds no table")
        return cls(folder, TableSpec.from_json(folder.read_text(TABLE_SPEC_FILE)))

    def partition(self, day: date) -> str:
        """Return the partition name for ``day``."""
        return f"{self.spec.day_column}={day}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the schema by position and add the day column. All casts must succeed."""
        return cast_to_schema(df, self.spec).withColumn(
            self.spec.day_column, self.time.cast("date")
        )

    def insert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows, matching columns by position. Idempotent for a given ``load_id``."""
        with self._fitting(df, load_id) as valid_df:
            self.append(valid_df, load_id)

    def upsert(self, df: DataFrame, rollup: RollupSpec) -> None:
        """Upsert the rows of ``rollup``, keyed by group and window.

        Unmatched existing rows are kept. Only days that overlap the incoming windows are rewritten.
        """
        if not self.partitions():
            self.insert(df)
            return
        with self._fitting(df) as valid_df, scratch_folder(
            df.sparkSession, "fresh"
        ) as scratch:
            self._replace_windows(materialize(valid_df, scratch), rollup)

    def replace_period(self, df: DataFrame, since: datetime, until: datetime) -> None:
        """Overwrite the range ``[since, until)``, in the table's time zone, with ``df``.

        Only days that overlap the range are rewritten. Input rows outside the range are ignored.
        """
        in_range = (self.time >= timestamp_literal(since)) & (
            self.time < timestamp_literal(until)
        )
        first = since.date()
        last = (until - timedelta(microseconds=1)).date()
        days = [
            self.partition(first + timedelta(n)) for n in range((last - first).days + 1)
        ]
        with self._fitting(df) as valid_df:
            self.rewrite(
                days, lambda old: old.filter(~in_range).union(valid_df.filter(in_range))
            )

    def rows(self) -> DataFrame:
        """Read all rows, with only the declared columns."""
        return self.read().drop(self.spec.day_column)

    def misfits(self) -> DataFrame:
        """Read the rows quarantined because of a failed cast, with all columns as strings."""
        schema = StructType(
            [StructField(n, StringType()) for n in self.spec.column_names]
        )
        return self._misfits.read("misfit", StructType().add("row", schema)).select(
            "row.*"
        )

    def group_columns(self, rollup: RollupSpec) -> list[Column]:
        """Return the grouping columns of ``rollup``, regardless of their declared type."""
        return [
            col(quoted(name))
            for name in self.spec.column_names[1 : 1 + len(rollup.groups)]
        ]

    def window_start_ms(self, rollup: RollupSpec) -> Column:
        """Return a row's window start, aligned in UTC but expressed in the table's time zone."""
        offset_ms = rollup.utc_offset_hours * HOUR * 1000
        return (
            floor_to(to_epoch_ms(self.time) - offset_ms, rollup.window_seconds * 1000)
            + offset_ms
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Range-partition a load by the sort key, so that lookups can skip most files.

        A row hash is the last range key, which lets a hot key be split across ranges. Computing
        the range boundaries costs a pass over the data, so a small load, whose ranges AQE would
        coalesce anyway, is written directly as one file per day.
        """
        if (
            is_aqe_enabled(df.sparkSession)
            and estimate_size_bytes(df) <= SMALL_LOAD_BYTES
        ):
            return df.repartition(*self.partition_by)
        return df.repartitionByRange(
            *self.partition_by, *self.sort_by, self._row_hash()
        )

    @contextmanager
    def _fitting(
        self, df: DataFrame, load_id: str | None = None
    ) -> Iterator[DataFrame]:
        """Quarantine rows that cannot be cast, and yield the rest conformed to the schema."""
        df = named(df, self.spec)
        is_castable = None if self.strict else can_cast_to_schema(df, self.spec)
        if is_castable is None:
            yield self.conform(df)
            return
        string_cols = (
            col(quoted(name)).cast("string").alias(name) for name in df.columns
        )
        quarantine_cols = struct(*string_cols).alias("row"), lit("misfit").alias(
            "outcome"
        )
        with cached(df):
            self._misfits.add(
                df.filter(~is_castable).select(*quarantine_cols),
                load_id or uuid.uuid4().hex,
            )
            yield self.conform(df.filter(is_castable))

    def _replace_windows(self, updates_df: DataFrame, rollup: RollupSpec) -> None:
        """Merge ``updates_df`` into the table by group and window.

        A window can span midnight, so its existing row may be in another day's partition.
        """
        start_ms = self.window_start_ms(rollup)
        length_ms = rollup.window_seconds * 1000
        first_day, last_day = (
            from_epoch_ms(start_ms + n).cast("date") for n in (0, length_ms - 1)
        )
        days_df = updates_df.select(
            explode(sequence(first_day, last_day)).alias(self.spec.day_column)
        )
        merge_key = struct(start_ms.alias("start"), struct(*self.group_columns(rollup)))
        update_keys_df = updates_df.select(merge_key.alias("window"))

        def merge(existing_df: DataFrame) -> DataFrame:
            keyed_df = existing_df.select(
                merge_key.alias("window"), struct("*").alias("row")
            )
            return (
                keyed_df.join(update_keys_df, "window", "anti")
                .select("row.*")
                .union(updates_df)
            )

        self.rewrite(self.partitions_of(days_df), merge)

"""Partitioned Parquet output with idempotent writes: a retry neither duplicates nor loses rows.

Spark writes every change to a staging folder, and one rename per partition commits it::

    <table>/day=2025-03-12/generation=<n>/load_id=<name>/part-*.parquet

An append adds a load to the partition's latest generation, unless that load ID already exists.
An overwrite creates the next generation, and readers see only the latest. Each partition is
therefore updated atomically, and nothing has to be deleted first.

Plain Parquet readers are unaware of generations, so a non-Parquet marker file is added to a
generation before it is superseded. A plain read is then correct if no stale files exist, and
fails otherwise.

Requires storage with atomic folder renames, and a single writer per partition at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, hour, lit, pmod, rand
from pyspark.sql.types import IntegerType, StructType

from tracetally.plans.names import quoted, make_unique_name
from tracetally.session import is_aqe_enabled
from tracetally.storage import Folder, ManagedFolder, create_empty_df

# Number of tasks that can write to one partition, even if it is too small for Spark to split.
_MIN_WRITERS = 16
_MARKER_LOAD_ID = "superseded"
_MARKER_FILE = "old-rows-here-read-only-the-newest-generation.parquet"
_MARKER_TEXT = (
    b"This generation was replaced. `tracetally files` lists the current ones.\n"
)


class ConcurrentWriteError(RuntimeError):
    """A partition was modified during a rewrite. The other writer's changes are preserved."""


class PartitionedTable:
    """A table whose partitions are named by their folders, such as ``day=2025-03-12``.

    ``schema`` includes the partition columns. Files are sorted by ``sort_by``. With several
    ``shards``, every load is dealt out at random to ``shard=<n>`` folders.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = ("day",),
        sort_by: Sequence[Column | str] = (),
        shards: int = 1,
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.shards = shards
        self._shard_key, self._generation_key, self._load_key = (
            make_unique_name(name, schema.names)
            for name in ("shard", "generation", "load_id")
        )
        self._own_paths: set[str] = set()

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return [
            name for name in self._partitions_in(self.folder) if self._contents(name)[1]
        ]

    def current(self) -> list[str]:
        """List the paths of the table's current data, for use with any Parquet reader."""
        return [
            self._generation(name, self._newest(name)).path
            for name in self.partitions()
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the distinct partitions in ``df``. Partition values must be dates or numbers."""
        segments = (
            concat(lit(f"{c}="), col(c).cast("string")) for c in self.partition_by
        )
        distinct_df = df.select(*self.partition_by).distinct()
        return sorted(
            name for (name,) in distinct_df.select(concat_ws("/", *segments)).collect()
        )

    def read(
        self, partitions: Iterable[str] | None = None, with_shard: bool = False
    ) -> DataFrame:
        """Read the latest generation of the given partitions, or of all partitions by default."""
        names = self._partitions_in(self.folder) if partitions is None else partitions
        latest = ((name, self._newest(name)) for name in names)
        paths = [
            self._generation(name, number).path
            for name, number in latest
            if number >= 0
        ]
        schema = StructType(list(self.schema.fields))
        if with_shard:
            schema.add(self._shard_key, IntegerType())
        if not paths:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*paths, pathGlobFilter="part-*").select(
            *map(quoted, schema.names)
        )
        return df.fillna({self._shard_key: 0}) if with_shard else df

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows. A retry with the same ``load_id`` skips partitions already committed."""
        with self._staged(df) as staged:
            for name, staged_dir in staged.items():
                generation = self._generation(name, max(self._newest(name), 0))
                load_dir = self._load(generation, load_id or uuid.uuid4().hex)
                # A load with an explicit ID serves as its commit record, so it is never reclaimed.
                if not load_id:
                    self._claim(self.folder / name, generation, load_dir)
                elif self._has_load(name, load_id):
                    continue
                staged_dir.move_to(load_dir)

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Overwrite only ``partitions`` with the result of applying ``transform`` to their rows.

        A retry with the same ``load_id`` skips partitions already committed.
        """
        load_id = load_id or uuid.uuid4().hex
        snapshots = {
            p: self._contents(p) for p in partitions if not self._has_load(p, load_id)
        }
        if not snapshots:
            return
        with self._staged(transform(self.read(snapshots))) as staged:
            for name, snapshot in snapshots.items():
                if self._contents(name) != snapshot:
                    raise ConcurrentWriteError(
                        f"{name} of {self.folder.path} has changed"
                    )
                self._add_generation(name, staged.get(name), load_id)

    def retire(self, partitions: Iterable[str]) -> None:
        """Drop partitions from the table without reading them."""
        for name in partitions:
            self._add_generation(name, None, "")

    def reclaim(self, partitions: Iterable[str] | None = None, spared: int = 0) -> None:
        """Delete superseded files written by this instance. In-flight reads may fail.

        The latest ``spared`` superseded generations of each partition are retained for such reads.
        """
        for name in (
            self._partitions_in(self.folder) if partitions is None else partitions
        ):
            for number in self._generations(name)[: -1 - spared]:
                generation = self._generation(name, number)
                for load_id in self._loads(generation):
                    self._discard_if_own(self._load(generation, load_id))
                if not self._loads(generation):
                    self._discard_if_own(self._load(generation, _MARKER_LOAD_ID))
                if not generation.holds("*"):
                    self._discard_if_own(generation)
            if not (self.folder / name).holds("*/*"):
                self._discard_if_own(self.folder / name)

    def superseded(self) -> list[str]:
        """List the paths of superseded generations that still contain data, for storage cleanup."""
        old_generations = (
            self._generation(name, number)
            for name in self._partitions_in(self.folder)
            for number in self._generations(name)[:-1]
        )
        return [folder.path for folder in old_generations if self._loads(folder)]

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce few files and large ones span many tasks."""
        if not is_aqe_enabled(df.sparkSession):
            return df
        salted_df = df.withColumn("_piece", pmod(self._row_hash(), lit(_MIN_WRITERS)))
        return salted_df.hint("rebalance", *self.partition_by, "_piece").drop("_piece")

    def _row_hash(self) -> Column:
        return F.hash(*map(quoted, self.schema.names))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[dict[str, ManagedFolder]]:
        """Write ``df`` to a staging folder and yield a mapping of partition names to folders."""
        df = self._dealt(df.select(*map(quoted, self.schema.names)))
        partition_cols = self.partition_by
        if self.shards > 1:
            # Assign shards after the last shuffle, so a task retry cannot lose or duplicate rows.
            df = df.withColumn(self._shard_key, (rand() * self.shards).cast("int"))
            partition_cols = [*partition_cols, self._shard_key]
        staging = self.folder.new_child("_staging")
        try:
            sorted_df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
            sorted_df.write.partitionBy(*partition_cols).parquet(staging.path)
            yield {name: staging / name for name in self._partitions_in(staging)}
        finally:
            staging.discard()

    def _add_generation(
        self, partition: str, staged_dir: ManagedFolder | None, load_id: str
    ) -> None:
        number, load_ids = self._contents(partition)
        if load_ids:
            self._mark_superseded(self._generation(partition, number))
        generation = self._generation(partition, number + 1)
        self._claim(
            self.folder / partition, generation, self._load(generation, load_id)
        )
        if staged_dir is None:
            generation.create()
            return
        staged_generation = self.folder.new_child("_staging")
        staged_dir.move_to(self._load(staged_generation, load_id))
        staged_generation.move_to(generation)

    def _mark_superseded(self, generation: Folder) -> None:
        marker = self._load(generation, _MARKER_LOAD_ID)
        self._claim(marker)
        file = (
            marker / f"{self._shard_key}=0" if self.shards > 1 else marker
        ) / _MARKER_FILE
        if not file.exists():
            file.write_file(_MARKER_TEXT)

    def _claim(self, *folders: Folder) -> None:
        """Before a write, record the folders that do not exist yet as owned by this instance."""
        self._own_paths.update(folder.path for folder in folders if not folder.exists())

    def _discard_if_own(self, folder: Folder) -> None:
        if folder.path in self._own_paths:
            ManagedFolder(folder.spark, folder.path).discard()
            self._own_paths.remove(folder.path)

    def _partitions_in(self, root: Folder) -> list[str]:
        names = [""]
        for column in self.partition_by:
            names = [
                f"{n}{column}={value}/"
                for n in names
                for value in (root / n).values(column)
            ]
        return [name.rstrip("/") for name in names]

    def _generation(self, partition: str, number: int) -> Folder:
        return self.folder / f"{partition}/{self._generation_key}={number}"

    def _generations(self, partition: str) -> list[int]:
        return sorted(map(int, (self.folder / partition).values(self._generation_key)))

    def _newest(self, partition: str) -> int:
        return max(self._generations(partition), default=-1)

    def _contents(self, partition: str) -> tuple[int, list[str]]:
        number = self._newest(partition)
        return number, self._loads(self._generation(partition, number))

    def _load(self, generation: Folder, load_id: str) -> Folder:
        return generation / f"{self._load_key}={load_id}"

    def _loads(self, generation: Folder) -> list[str]:
        return [
            name
            for name in generation.values(self._load_key)
            if name != _MARKER_LOAD_ID
        ]

    def _has_load(self, partition: str, load_id: str) -> bool:
        """Check all generations for the load, since it may have been compacted before a retry."""
        return (self.folder / partition).holds(f"*/{self._load_key}={load_id}")


def with_day_partition(df: DataFrame, time_column: str) -> DataFrame:
    """Add a ``day`` partition column derived from ``time_column``."""
    return df.withColumn("day", col(time_column).cast("date"))


def with_day_and_hour_partitions(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``day`` and ``hour`` partition columns derived from ``time_column``."""
    return with_day_partition(df, time_column).withColumn("hour", hour(time_column))


def write_partitioned(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = ("day",),
    sort_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Write ``df`` as a new partitioned table and read it back."""
    table = PartitionedTable(folder, df.schema, partition_by, sort_by)
    if table.partitions():
        raise FileExistsError(f"{folder.path} already holds a table")
    table.append(df, load_id="all")
    return table.read()


def write_partitioned_by_day(
    df: DataFrame,
    folder: Folder,
    time_column: str,
    sort_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Like :func:`write_partitioned`, but partition by the date of ``time_column``."""
    return write_partitioned(
        with_day_partition(df, time_column), folder, sort_by=sort_by
    ).drop("day")

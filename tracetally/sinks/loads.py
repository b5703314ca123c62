"""Append-only tables with idempotent writes keyed by load ID."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from tracetally.functions.integers import sum_if
from tracetally.storage import Folder, ManagedFolder, create_empty_df


class LoadTables:
    """One table for each value of ``column``: ``<folder>/<column>=<value>/load_id=<name>/``.

    A single write stages data for all tables, then each partition is renamed into place.
    No TTL is applied.
    """

    def __init__(self, folder: Folder, column: str):
        self.folder = folder
        self._column = column
        self._own: dict[tuple[str, str], ManagedFolder] = {}

    def add(self, df: DataFrame, load_id: str) -> None:
        """Append each row to its table. Retrying a ``load_id`` adds only the missing partitions."""
        with self.staged(df) as partitions:
            for value, staged_dir in partitions.items():
                self.publish(value, staged_dir, load_id)

    def add_counted(
        self, df: DataFrame, load_id: str, weight_col: str, values: Iterable[str]
    ) -> dict[str, int]:
        """Run :meth:`add` and return the sum of ``weight_col`` for each table in ``values``.

        The sums are observed in the write tasks, so upstream stage retries do not double-count.
        """
        observation = Observation()
        sums = (
            sum_if(col(self._column) == value, weight_col).alias(value)
            for value in values
        )
        self.add(df.observe(observation, *sums), load_id)
        return observation.get

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[dict[str, ManagedFolder]]:
        """Stage ``df``, yield folders by partition value, and delete unpublished ones on exit."""
        staging_dir = self.folder.new_child("_staging")
        try:
            df.write.partitionBy(self._column).parquet(staging_dir.path)
            values = staging_dir.values(self._column)
            yield {value: staging_dir / f"{self._column}={value}" for value in values}
        finally:
            staging_dir.discard()

    def publish(self, value: str, staged_dir: ManagedFolder, load_id: str) -> None:
        """Move staged files into a table under ``load_id``, unless that load already exists."""
        load_dir = self._table(value) / f"load_id={load_id}"
        if not load_dir.exists():
            self._own[value, load_id] = staged_dir.move_to(load_dir)

    def release(self, value: str, load_id: str) -> None:
        """Delete a load that is no longer needed, but only if this instance published it."""
        if load_dir := self._own.pop((value, load_id), None):
            load_dir.discard()

    def read(self, value: str, schema: StructType) -> DataFrame:
        """Read the table for ``value``, or return an empty DataFrame if it does not exist."""
        table = self._table(value)
        if not table.exists():
            return create_empty_df(table.spark, schema)
        return table.spark.read.schema(schema).parquet(
            table.path, recursiveFileLookup=True
        )

    def stream(self, value: str, schema: StructType) -> DataFrame:
        """Read the table for ``value`` as a stream, including the ``load_id`` column."""
        table = self._table(value)
        table.create()
        stream_schema = StructType(list(schema.fields)).add("load_id", StringType())
        return table.spark.readStream.schema(stream_schema).parquet(table.path)

    def _table(self, value: str) -> Folder:
        return self.folder / f"{self._column}={value}"

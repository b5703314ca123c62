"""Landing tables for a job's decoded input, split into accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from tracetally.session import (
    SMALL_ARROW_BATCH_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    overriding,
)
from tracetally.sources.rejection import (
    REJECTED_COLUMN,
    fail_on_rejected,
    is_rejected,
    rejected,
)
from tracetally.storage import Folder
from tracetally.streaming.runner import StreamRunner

_WRITE_SETTINGS = CONCURRENT_WRITER_SETTINGS | SMALL_ARROW_BATCH_SETTINGS


class Intake:
    """Writes a reader's batch or streaming output to two tables::

        <folder>/outcome=accepted/
        <folder>/outcome=quarantined/

    A single partitioned write populates both, so the input is decoded once, nothing is cached
    or shuffled, and each row is committed to exactly one table. In ``strict`` mode, a rejected
    row fails the job instead of being quarantined.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: Folder,
        strict: bool = False,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self._partition_by = ["outcome", *partition_by]
        outcome = (
            when(is_rejected(), "quarantined").otherwise("accepted").alias("outcome")
        )
        data_columns = [name for name in rows.columns if name not in partition_by]
        checked_df = fail_on_rejected(rows) if strict else rows
        self._rows = checked_df.select(*data_columns, outcome, *partition_by)

    def write(self) -> DataFrame:
        """Write a batch to the folder, which must not exist yet, and return the accepted rows."""
        with overriding(self._rows.sparkSession, _WRITE_SETTINGS):
            self._rows.write.partitionBy(*self._partition_by).parquet(self.folder.path)
        return self.accepted()

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start a streaming append to the folder, with exactly-once semantics across restarts."""
        runner = runner.with_settings(_WRITE_SETTINGS)
        return runner.start_files(self._rows, self.folder, self._partition_by)

    def accepted(self) -> DataFrame:
        """Return the accepted rows written so far."""
        return (
            self._read().filter("outcome = 'accepted'").drop("outcome", REJECTED_COLUMN)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw quarantined input with its rejection ``reason``."""
        return rejected(self._read().filter("outcome = 'quarantined'"))

    def everything(self) -> DataFrame:
        """Return the decoded columns of all rows, both accepted and quarantined."""
        return self._read().drop("outcome", REJECTED_COLUMN)

    def _read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(self._rows.schema.toNullable())
        return reader.parquet(self.folder.path)

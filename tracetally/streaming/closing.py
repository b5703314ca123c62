"""Second stage of a streaming rollup: merge staged partial aggregates into finalized windows.

The first query decodes its input once, quarantines invalid records, and writes one partial
aggregate per window and group for each micro-batch. Each partial carries its maximum event time,
so this second query has the same watermark as it would over the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from tracetally.operators.rollup import EVENT_COUNT_COL, merge_partials, partial_schema
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.sinks.loads import LoadTables
from tracetally.storage import cached
from tracetally.streaming.guard import FUTURE_EVENTS_METRIC
from tracetally.streaming.lateness import EMITTED, ENTERED
from tracetally.streaming.runner import InsertFn, StreamRunner


class WindowCloser:
    """Merges partial aggregates streamed from a ``table`` in ``loads``, with its own watermark."""

    def __init__(
        self, spec: RollupSpec, loads: LoadTables, table: str, runner: StreamRunner
    ):
        runner.check_unchanged(spec.state_layout)
        self._spec = spec
        self._loads = loads
        self._table = table
        self._runner = runner
        self._query: StreamingQuery | None = None
        self._consumed: set[str] = set()

    def start(self, insert_fn: InsertFn) -> StreamingQuery:
        """Start emitting each closed window (time, groups and measure) once to ``insert_fn``."""

        def write_batch(windows_df: DataFrame, load_id: str) -> None:
            self._note_consumed()
            # Cache the batch: a write evaluates it twice, and each evaluation would update state.
            with cached(windows_df):
                if event_count := windows_df.agg(F.sum(EVENT_COUNT_COL)).first()[0]:
                    insert_fn(windows_df.select(*self._spec.row_columns), load_id)
            self._runner.ledger.record(f"closed-{load_id}", {EMITTED: event_count})

        partials_df = self._loads.stream(self._table, partial_schema(self._spec))
        partials_df = partials_df.observe("read", collect_set("load_id").alias("loads"))
        self._query = self._runner.start(
            merge_partials(partials_df, self._spec), write_batch
        )
        return self._query

    def landed(
        self, load_id: str, input_count: int | None, future_count: int | None
    ) -> None:
        """Record a new load's event counts and release earlier loads already merged into state."""
        self._runner.ledger.record(
            f"landed-{load_id}",
            {ENTERED: input_count, FUTURE_EVENTS_METRIC: future_count},
        )
        self._note_consumed()
        for consumed_id in self._consumed - {load_id}:
            self._loads.release(self._table, consumed_id)
            self._consumed.remove(consumed_id)

    def _note_consumed(self) -> None:
        """Mark the loads in the latest query progress as consumed.

        Progress is reported after the commit, so these loads are never read again.
        """
        if progress := self._query and self._query.lastProgress:
            self._consumed.update(
                *(metrics["loads"] for metrics in progress.observedMetrics.values())
            )

"""Count the late events dropped by a streaming rollup.

Spark's ``numRowsDroppedByWatermark`` counts rows after partial aggregation within a task, so it
undercounts events. The exact number comes from reconciling counts: every input event was emitted
in a closed window, is pending in an open window, or was dropped.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from tracetally.storage import Folder
from tracetally.streaming.guard import FUTURE_EVENTS_METRIC
from tracetally.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

ENTERED, EMITTED = "entered", "emitted"


@dataclass(frozen=True)
class EventCounts:
    """Cumulative event counts for a rollup across all of its runs.

    Future-dated events (``ahead``) are filtered out upstream and not included in ``entered``.
    """

    entered: int
    emitted: int
    waiting: int
    ahead: int

    @classmethod
    def of(cls, runner: StreamRunner) -> EventCounts:
        """Load the counts from a stopped rollup's metrics log and state store.

        The rollup's last aggregate must be the event count.
        """
        totals, pending_count = runner.ledger.totals(), 0
        if totals[ENTERED]:
            reader = runner.checkpoint.spark.read.format("statestore")
            state_df = reader.load((runner.checkpoint / "query").path).select("value.*")
            col_names = [f"value_{i}" for i in range(len(state_df.columns))]
            pending_count = (
                state_df.toDF(*col_names).agg(F.sum(col_names[-1])).first()[0] or 0
            )
        return cls(
            totals[ENTERED],
            totals[EMITTED],
            pending_count,
            totals[FUTURE_EVENTS_METRIC],
        )

    @property
    def dropped(self) -> int:
        """The number of events that arrived after their window had closed."""
        return self.entered - self.emitted - self.waiting

    def report(self, folder: Folder) -> None:
        """Write the counts to ``lateness.json`` and warn about any late or future-dated events."""
        folder.remember(
            "lateness.json", json.dumps({**asdict(self), "dropped": self.dropped})
        )
        if self.dropped or self.ahead:
            message = "of %d events, %d were too far ahead and %d were late"
            log.warning(message, self.entered + self.ahead, self.ahead, self.dropped)

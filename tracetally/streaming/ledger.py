"""Streaming metrics, persisted per micro-batch so that they survive restarts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql.functions import explode, from_json

from tracetally.storage import Folder


class MetricsLog:
    """Stores metrics in a folder, as one small JSON file per entry with a non-zero count."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def record(self, entry: str, counts: Mapping[str, int | None]) -> None:
        """Write non-zero ``counts`` idempotently, so a retried micro-batch is counted once."""
        if nonzero_counts := {name: count for name, count in counts.items() if count}:
            self.folder.remember(f"{entry}.json", json.dumps(nonzero_counts))

    def totals(self) -> Counter:
        """Sum each metric across all entries."""
        if not self.folder.exists():
            return Counter()
        entries_df = self.folder.spark.read.text(self.folder.path)
        counts_df = entries_df.select(
            explode(from_json("value", "map<string, bigint>"))
        )
        return Counter(dict(counts_df.groupBy("key").sum("value").collect()))

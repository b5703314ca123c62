"""Helpers for feeding test rows to a streaming query and simulating crashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.tables import make_arrow_table, make_dataframe, to_tuples
from tracetally import Folder
from tracetally.sources.topics import FolderTopic
from tracetally.streaming.runner import process_backlog


class FakeTopic(FolderTopic):
    """A file-backed test topic with the schema of an input table."""

    def __init__(self, folder: Folder, table: str):
        super().__init__(
            folder / "topic", make_dataframe(folder.spark, table, []).schema
        )
        self._table = table

    def send(self, rows: Sequence[dict]) -> None:
        self.publish(make_dataframe(self.folder.spark, self._table, rows))


def collect_after_each_delivery(
    folder: Folder,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    *batches: Sequence[dict],
    settings: Mapping[str, str] | None = None,
) -> list[list[tuple]]:
    """Return the cumulative output after each input batch, restarting the query for each one."""
    topic, snapshots = FakeTopic(folder, table), []
    for rows in batches:
        topic.send(rows)
        snapshots.append(
            sorted(
                to_tuples(process_backlog(transform(topic.stream()), folder, settings))
            )
        )
    return snapshots


def deliveries(
    directory: Path, spans: Sequence[dict], cutoffs: Sequence[datetime]
) -> Iterator[str]:
    """Write ``spans`` in batches split at arrival-time cutoffs, yielding the directory after each."""
    (table := directory / "spans.parquet").mkdir()
    for batch_id, (start, end) in enumerate(
        pairwise([datetime.min, *cutoffs, datetime.max])
    ):
        batch = [span for span in spans if start <= span["received_at"] < end]
        pq.write_table(make_arrow_table("spans", batch), table / f"{batch_id}.parquet")
        yield str(directory)


def delete_last_commits(checkpoint: Folder) -> None:
    """Delete each query's last commit to simulate a crash between the write and its commit."""
    for commits_dir in Path(checkpoint.path).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

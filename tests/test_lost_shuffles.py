"""Tests that stateful and table-writing jobs return the same rows after stage retries."""

from __future__ import annotations

import pytest

from tests.support.answers import assert_job_result
from tests.support.builders import later, record, result_timestamp
from tests.support.losses import run_with_shuffle_loss
from tests.support.tables import make_dataframe, to_tuples
from tracetally.jobs.catalog import discover_jobs
from tracetally.jobs.streams.late_records import (
    WEIGHT_PER_SERVICE,
    replay_dropping_late,
)
from tracetally.streaming.lateness import EventCounts


@pytest.mark.parametrize(
    "name",
    [
        "span_rate_stream",
        "span_rate_backfill_partial",
        "target_table_shards",
        "stream_call_pairs",
        "peak_concurrency",
    ],
)
def test_shuffle_loss_does_not_drop_or_duplicate_rows(spark, sample_dir, name):
    job = discover_jobs()[name]
    run_with_shuffle_loss(
        spark, lambda: assert_job_result(job, job(spark, sample_dir), sample_dir)
    )


def test_late_and_future_dated_records_are_counted_once(spark, folder):
    second_batch = [
        {**record(n), "received_at": later(1)} for n in (1, 1, 1, 6, 30, 9000)
    ]
    archive_df = make_dataframe(
        spark, "span_records", [record(0), record(16), *second_batch]
    )

    def assert_replay_result() -> None:
        windows_df, event_counts = replay_dropping_late(
            archive_df,
            WEIGHT_PER_SERVICE,
            [later(1)],
            folder.new_child("run"),
            max_ahead_seconds=60,
        )
        assert sorted(to_tuples(windows_df)) == [
            (result_timestamp(seconds), "api", 2) for seconds in (0, 6, 16)
        ]
        assert event_counts == EventCounts(entered=7, emitted=3, waiting=1, ahead=1)

    run_with_shuffle_loss(spark, assert_replay_result)

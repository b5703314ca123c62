"""Span rate job tests for startup, restarts, crash recovery and bad messages (synthetic data)."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support.builders import (
    make_config_json,
    payload,
    result_timestamp,
    make_topic_rows,
)
from tests.support.streams import FakeTopic, delete_last_commits
from tests.support.tables import make_dataframe, to_tuples
from tracetally import (
    ConfigError,
    Folder,
    JobConfig,
    StreamRunner,
    finish,
    span_rate_config,
)
from tracetally.jobs.span_rate.job import SpanRateJob
from tracetally.jobs.span_rate.live import start_live
from tracetally.sources.topics import KafkaTopic

SPAN_COUNT_CONFIG = JobConfig.from_json(make_config_json(measure=""))


class Deployment:
    """A test topic, warehouse and checkpoint. Each run creates a new job to simulate a restart."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.feed = FakeTopic(folder, "otlp_messages")
        self.runner = StreamRunner(folder / "checkpoint")

    def send(self, *payloads: bytes | None) -> None:
        self.feed.send(make_topic_rows(payloads))

    def run(
        self, config=SPAN_COUNT_CONFIG, strict=False, from_latest=False
    ) -> list[tuple]:
        job = SpanRateJob(config, self.folder, strict=strict)
        read_latest = self.feed.stream_from_latest
        messages = (
            read_latest(self.runner.checkpoint) if from_latest else self.feed.stream()
        )
        finish(job.start(messages, self.runner))
        return sorted(to_tuples(job.table.rows()))

    def quarantined(self) -> list[tuple]:
        intake = SpanRateJob(SPAN_COUNT_CONFIG, self.folder).intake(
            self.feed.stream(), self.runner
        )
        return sorted(to_tuples(intake.quarantined().select("reason", "payload")))


@pytest.fixture
def deployment(folder) -> Deployment:
    return Deployment(folder)


def test_window_closes_ten_seconds_after_end_and_drops_late_spans(deployment):
    deployment.send(payload("api", 2, 4.999, 14.999))
    assert deployment.run() == []
    deployment.send(payload("api", 1.5), payload("web", 15))
    assert deployment.run() == [(result_timestamp(1), "api", 3)]
    deployment.send(payload("api", 0), payload("new", 3), payload("web", 9, 20))
    assert deployment.run() == [
        (result_timestamp(1), "api", 3),
        (result_timestamp(9), "web", 1),
    ]
    counts = SpanRateJob(SPAN_COUNT_CONFIG, deployment.folder).balance(
        deployment.runner
    )
    assert (counts.entered, counts.emitted, counts.waiting, counts.dropped) == (
        9,
        4,
        3,
        2,
    )


def test_crash_replay_and_idle_restarts_are_idempotent(deployment):
    deployment.send(payload("api", 0, 60), b"\xff", None)
    assert deployment.run() == [(result_timestamp(0), "api", 1)]
    delete_last_commits(deployment.runner.checkpoint)
    assert deployment.run() == deployment.run() == [(result_timestamp(0), "api", 1)]
    assert deployment.quarantined() == [("null", None), ("undecodable", b"\xff")]


def test_only_first_run_starts_from_latest_offset(deployment):
    deployment.send(payload("history", 0, 9000))
    assert deployment.run(from_latest=True) == []
    deployment.send(payload("while down", 0, 60))
    assert deployment.run(from_latest=True) == [(result_timestamp(0), "while down", 1)]


def test_strict_mode_fails_on_bad_message_and_lenient_mode_resumes(deployment):
    deployment.send(payload("api", 0))
    assert deployment.run(strict=True) == []
    deployment.send(payload("api", 1, 60), b"\xff")
    with pytest.raises(StreamingQueryException, match="strict mode"):
        deployment.run(strict=True)
    assert deployment.run() == [(result_timestamp(0), "api", 2)]


def test_restart_rejects_changed_window_duration(deployment):
    deployment.run()
    new_config = replace(
        SPAN_COUNT_CONFIG, rollup=replace(SPAN_COUNT_CONFIG.rollup, window_seconds=60)
    )
    with pytest.raises(ConfigError, match="every 5 s"):
        deployment.run(new_config)


def test_clock_skew_limit_stops_future_span_from_advancing_watermark(deployment):
    config = replace(SPAN_COUNT_CONFIG, max_ahead_seconds=60)
    deployment.send(payload("wrong clock", 10**8))
    deployment.run(config)
    deployment.send(payload("api", 0, 60))
    assert deployment.run(config) == [(result_timestamp(0), "api", 1)]
    assert SpanRateJob(config, deployment.folder).balance(deployment.runner).ahead == 1


def test_intake_pre_aggregates_spans_by_window_and_group(deployment):
    deployment.send(
        *(payload(service, *[1, 2, 7] * 200) for service in ["api", "web"] * 5)
    )
    deployment.run()
    job = SpanRateJob(SPAN_COUNT_CONFIG, deployment.folder)
    assert (
        job.intake(deployment.feed.stream(), deployment.runner).accepted().count() == 4
    )


def test_dead_letters_are_retained_past_table_ttl(deployment, tmp_path):
    deployment.send(b"\xff")
    deployment.run()
    for path in tmp_path.glob("made_up_intake/**/*.parquet"):
        os.utime(path, (0, 0))
    deployment.feed.send(make_topic_rows([None]) * 2)
    deployment.run()
    assert deployment.quarantined() == [
        ("null", None),
        ("null", None),
        ("undecodable", b"\xff"),
    ]
    assert not list(tmp_path.rglob("_spark_metadata"))


def test_small_micro_batch_writes_one_file_regardless_of_state_partitions(
    deployment, tmp_path
):
    deployment.runner = deployment.runner.with_settings(
        {"spark.sql.shuffle.partitions": "6"}
    )
    deployment.send(payload("api", *range(0, 500, 5)))
    assert len(deployment.run()) == 97
    assert len(list(tmp_path.glob("made_up/day=*/**/*.parquet"))) == 1


def test_two_instances_can_share_a_table(deployment):
    deployment.send(payload("api", 0, 60))
    deployment.run()
    deployment.runner = StreamRunner(deployment.folder / "other_checkpoint")
    assert deployment.run() == [(result_timestamp(0), "api", 1)] * 2


@pytest.mark.parametrize(
    "text", [make_config_json(["$.region"]), make_config_json(measure="$.service")]
)
def test_rejects_invalid_span_path_before_creating_files(folder, tmp_path, text):
    with pytest.raises(ConfigError, match="a span's record"):
        SpanRateJob(JobConfig.from_json(text), folder)
    assert not list(tmp_path.iterdir())


def test_backfill_is_idempotent(spark, folder):
    rows = make_topic_rows([payload("api", *[1] * 13), payload("web", 3, 4), b"\xff"])
    archive_df = make_dataframe(spark, "otlp_messages", rows)
    for _ in range(2):
        job = SpanRateJob(span_rate_config(), folder)
        assert job.backfill(archive_df).quarantined().count() == 1
        assert sorted(to_tuples(job.table.rows())) == [
            (result_timestamp(1), "api", 5),
            (result_timestamp(3), "web", 0),
        ]
    with pytest.raises(Exception, match="strict mode"):
        SpanRateJob(span_rate_config(), folder, strict=True).backfill(archive_df)


def test_backfill_preserves_windows_not_in_archive(spark, folder):
    job = SpanRateJob(SPAN_COUNT_CONFIG, folder)
    for messages in (
        [payload("api", 1, 600), payload("web", 2)],
        [payload("api", 0, 1)],
    ):
        job.backfill(make_dataframe(spark, "otlp_messages", make_topic_rows(messages)))
    expected = [
        (result_timestamp(0), "api", 2),
        (result_timestamp(2), "web", 1),
        (result_timestamp(600), "api", 1),
    ]
    assert sorted(to_tuples(job.table.rows())) == expected


def test_backfill_overwrites_exactly_the_given_period(spark, folder):
    def make_archive(*messages: bytes):
        return make_dataframe(spark, "otlp_messages", make_topic_rows(messages))

    job = SpanRateJob(SPAN_COUNT_CONFIG, folder)
    period = (result_timestamp(10), result_timestamp(20))
    job.backfill(make_archive(payload("old", 9.9, 10, 19.9, 20)))
    for _ in range(2):
        intake = job.backfill(make_archive(payload("new", 9, 15, 20, 21)), period)
        expected = [
            (result_timestamp(9), "old", 1),
            (result_timestamp(15), "new", 1),
            (result_timestamp(20), "old", 1),
        ]
        assert sorted(to_tuples(job.table.rows())) == expected
    assert json.loads(intake.folder.read_text("counts.json"))["outside"] == 3
    with pytest.raises(ValueError, match="whole windows"):
        job.backfill(make_archive(), (result_timestamp(11), result_timestamp(20)))


def test_live_job_stays_active_writes_all_shards_and_cleans_up_intake(
    deployment, tmp_path
):
    records = deployment.feed.stream().select(
        col("topic_partition").alias("partition"),
        col("topic_offset").alias("offset"),
        timestamp_seconds(lit(0)).alias("timestamp"),
        col("payload").alias("value"),
    )
    job = SpanRateJob(
        JobConfig.from_json(make_config_json(cluster="ring")), deployment.folder
    )
    queries = start_live(
        job, records, deployment.runner.checkpoint, trigger_seconds=0.1
    )
    try:
        for seconds, closed_windows in (
            (range(0, 1000, 5), 197),
            ([2000], 200),
            ([2001], 200),
        ):
            deployment.send(payload("api", *seconds))
            for query in queries:
                query.processAllAvailable()
            assert job.table.rows().count() == closed_windows
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert {row.shard for row in job.table.read(with_shard=True).collect()} == {
        0,
        1,
        2,
        3,
    }
    assert not list(tmp_path.glob("made_up_intake/*/outcome=accepted/*-0"))


def test_kafka_reader_options_start_from_latest_offsets():
    # Placeholder broker address.
    topic = KafkaTopic("broker.invalid:9092", options={"maxOffsetsPerTrigger": "1000"})
    assert topic.reader_options(from_latest=True) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "otlp_spans",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }

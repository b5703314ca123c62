"""Tests for state, eviction and output of the other streaming jobs across batches and restarts."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    at_ns,
    make_config_json,
    later,
    payload,
    record,
    span,
    result_timestamp,
    make_topic_rows,
)
from tests.support.streams import (
    FakeTopic,
    collect_after_each_delivery,
    deliveries,
    delete_last_commits,
)
from tests.support.tables import (
    NS_PER_SECOND,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    to_epoch_ns,
    read_rows,
    run_sql,
    to_tuples,
    write_tables,
)
from tracetally import JobConfig, Measure, RollupSpec, StreamRunner, finish
from tracetally.jobs.catalog import load_equivalent_sql
from tracetally.jobs.configured.rollups import ConfiguredRollups
from tracetally.jobs.streams import monitors
from tracetally.jobs.streams.archive import span_archive
from tracetally.jobs.streams.call_pairs import CallMatcher, stream_call_pairs
from tracetally.jobs.streams.late_records import (
    WEIGHT_PER_SERVICE,
    LiveRollup,
    replay_dropping_late,
)
from tracetally.jobs.streams.messages import compute_deduplicated_rates
from tracetally.sources.messages import PROTOBUF, decode
from tracetally.sources.otlp import SPAN_KEY_PROJECTION
from tracetally.sources.tables import read_table, stream_table
from tracetally.streaming.runner import process_backlog


def test_deduplicates_message_redelivered_after_restart(spark, folder):
    message = payload("api", 0, 1, 2, 3, 4)
    emitted = collect_after_each_delivery(
        folder,
        "otlp_messages",
        lambda messages: compute_deduplicated_rates(
            decode(messages, PROTOBUF, SPAN_KEY_PROJECTION)
        ),
        make_topic_rows([message]),
        make_topic_rows([message, payload("api", 60)]),
    )
    assert emitted == [[], [(result_timestamp(0), "api", 2)]]
    state_reader = spark.read.format("statestore").option(
        "path", f"{folder.path}/checkpoint/query"
    )
    dedup_state_df = state_reader.option("operatorId", 1).load().select("key.start_ns")
    assert to_tuples(dedup_state_df) == [(at_ns(60),)]


def test_spike_baseline_persists_across_restart(folder):
    emitted = collect_after_each_delivery(
        folder,
        "spans",
        monitors.spike_alerts,
        [span(0)] * 40 + [span(70)],
        [span(120)] * 12 + [span(660)] * 10 + [span(730)],
    )
    first_alert = (later(0), "api", 40, 0)
    assert emitted == [[first_alert], [first_alert, (later(660), "api", 10, 13)]]


def test_session_stays_open_across_exact_thirty_second_gap_and_restart(folder):
    emitted = collect_after_each_delivery(
        folder,
        "spans",
        monitors.trace_sessions,
        [span(0)],
        [span(30), span(60.001), span(69.999, trace_id="other")],
        [span(70, trace_id="other")],
        settings=monitors.LOCAL_SESSION_MERGE_CONF,
    )
    assert emitted == [[], [], [("t", later(0), later(30), 2, 0, 2)]]


def test_matches_calls_once_in_either_order_and_evicts_old_spans(spark, folder):
    def match_batch(load_id: str, *spans: dict) -> list[tuple]:
        matcher = CallMatcher(folder)
        matcher.match(make_dataframe(spark, "spans", spans), load_id)
        return sorted(
            to_tuples(matcher.pairs.read().select("span_id", "caller", "offset_ns"))
        )

    early_child = span(0, span_id="early", parent_span_id="p")
    parent = span(1, span_id="p", service="web")
    boundary_child = span(61, span_id="edge", parent_span_id="p")
    out_of_range_child = span(61.001, span_id="too far", parent_span_id="p")
    expected = [("early", "web", -NS_PER_SECOND), ("edge", "web", 60 * NS_PER_SECOND)]
    assert match_batch("0", early_child) == []
    assert match_batch("1", parent) == match_batch("1", parent) == expected[:1]
    assert (
        match_batch("2", early_child, parent, boundary_child, out_of_range_child)
        == expected
    )
    assert match_batch("3", span(8 * 3600, span_id="newest")) == expected
    assert to_tuples(CallMatcher(folder).waiting.read().select("span_id")) == [
        ("newest",)
    ]
    assert CallMatcher(folder).ledger.totals()["expired"] >= 4


def test_matches_parent_arriving_hours_late_despite_clock_skew(spark, folder):
    child = span(15, span_id="c", parent_span_id="p")
    future_span = span(10**8, span_id="w", received_at=later(20))
    parent = span(0, span_id="p", service="web", received_at=later(2 * 3600))
    overdue_span = span(-86_400, span_id="o", received_at=later(2 * 3600))
    matcher = CallMatcher(folder)
    for load_id, spans in enumerate([[child, future_span], [], [parent, overdue_span]]):
        matcher.match(make_dataframe(spark, "spans", spans), str(load_id))
    assert to_tuples(matcher.pairs.read().select("span_id", "offset_ns")) == [
        ("c", 15 * NS_PER_SECOND)
    ]
    assert matcher.ledger.totals() == {"overdue": 1}


@pytest.mark.parametrize("cuts", [[(12, 0)], [(11, 12), (12, 0), (12, 12)]])
def test_finds_all_sample_call_pairs_across_batches(folder, sample_dir, tmp_path, cuts):
    spans = read_rows(sample_dir, "spans")
    for data_dir in deliveries(
        tmp_path, spans, [datetime(2025, 3, *cutoff) for cutoff in cuts]
    ):
        actual_df = stream_call_pairs(
            folder.spark, data_dir, work_dir=f"{tmp_path}/work"
        )
        state_df = CallMatcher(folder / "work").waiting.read()
        assert to_tuples(
            state_df.selectExpr("max(arrival_hour) - min(arrival_hour)")
        ) == [(7,)]
    assert_same_rows(
        actual_df,
        to_tuples(run_sql(sample_dir, load_equivalent_sql(stream_call_pairs))),
    )


@pytest.mark.parametrize(
    "monitor", [monitors.stream_sliding_error_share, monitors.stream_trace_sessions]
)
def test_monitor_with_clock_skew_limit_tolerates_future_spans(
    folder, sample_dir, tmp_path, monitor
):
    spans = read_rows(sample_dir, "spans")
    for data_dir in deliveries(tmp_path, spans, [datetime(2025, 3, 12)]):
        actual_df = monitor(
            folder.spark, data_dir, max_ahead_seconds=60, work_dir=f"{tmp_path}/work"
        )
    valid_spans = [
        s
        for s in spans
        if (s["start_ns"] or 0) <= to_epoch_ns(s["received_at"]) + 60 * NS_PER_SECOND
    ]
    (backlog_dir := tmp_path / "backlog").mkdir()
    expected = set(
        to_tuples(
            run_sql(
                write_tables(backlog_dir, spans=valid_spans),
                load_equivalent_sql(monitor),
            )
        )
    )
    counts = StreamRunner(folder / "work/checkpoint").ledger.totals()
    assert counts["ahead"] == len(spans) - len(valid_spans) > 0
    assert len(expected - set(to_tuples(actual_df))) <= 5 * counts["late_rows"] < 100


@pytest.mark.parametrize("column", ["dt", "topic_partition"])
def test_streaming_partitioned_table_matches_batch_read(folder, tmp_path, column):
    spark = folder.spark
    rows = make_topic_rows([b"a", b"b"])
    for index, row in enumerate(rows):
        (partition_dir := tmp_path / f"otlp_messages.parquet/{column}={index}").mkdir(
            parents=True
        )
        table = make_arrow_table("otlp_messages", [row])
        pq.write_table(
            table.select(set(table.column_names) - {column}),
            partition_dir / "part.parquet",
        )
        streamed_df = process_backlog(
            stream_table(spark, folder.path, "otlp_messages"), folder / "work"
        )
    assert streamed_df.dropna().count() == 2
    assert_same_rows(
        streamed_df, to_tuples(read_table(spark, folder.path, "otlp_messages"))
    )


def test_ledger_sums_many_batches_and_counts_replayed_batch_once(folder):
    ledger = StreamRunner(folder).ledger
    for batch_id in [*range(120), 119]:
        ledger.record(
            f"batch-{batch_id}", {"entered": 2, "emitted": batch_id % 2, "ahead": None}
        )
    assert ledger.totals() == {"entered": 240, "emitted": 60}


def test_reused_span_id_matches_only_within_join_range_across_time_buckets(
    spark, folder
):
    parent_times = range(0, 7200, 45)
    child_times = range(7, 7200, 170)
    spans = [
        *(span(second, span_id="p", service="web") for second in parent_times),
        *(
            span(second, span_id=str(second), parent_span_id="p")
            for second in child_times
        ),
    ]
    matcher = CallMatcher(folder)
    matcher.match(make_dataframe(spark, "spans", spans), "0")
    expected = [
        (str(c), (c - p) * NS_PER_SECOND)
        for c in child_times
        for p in parent_times
        if abs(c - p) <= 60
    ]
    assert sorted(
        to_tuples(matcher.pairs.read().select("span_id", "offset_ns"))
    ) == sorted(expected)


def test_late_records_are_counted_individually(spark, folder):
    second_batch = [{**record(n), "received_at": later(1)} for n in (1, 1, 1, 6, 30)]
    archive_df = make_dataframe(
        spark, "span_records", [record(0), record(16), *second_batch]
    )
    windows, counts = replay_dropping_late(
        archive_df, WEIGHT_PER_SERVICE, [later(1)], folder
    )
    assert sorted(to_tuples(windows)) == [
        (result_timestamp(seconds), "api", 2) for seconds in (0, 6, 16)
    ]
    assert (counts.entered, counts.emitted, counts.waiting, counts.dropped) == (
        7,
        3,
        1,
        3,
    )


def test_live_rollup_merges_late_records_and_ignores_replayed_batch(folder):
    topic = FakeTopic(folder, "span_records")
    runner = StreamRunner(folder / "checkpoint")

    def run() -> list[tuple]:
        live_rollup = LiveRollup(WEIGHT_PER_SERVICE, folder / "table")
        finish([runner.start(topic.stream(), live_rollup.merge)])
        return sorted(
            to_tuples(live_rollup.rows().select("timestamp", "total", "deliveries"))
        )

    topic.send([record(3), record(9000)])
    assert run() == [(result_timestamp(3), 2, 1), (result_timestamp(9000), 2, 1)]
    topic.send([record(1, count=5)])
    assert run() == [(result_timestamp(1), 7, 2), (result_timestamp(9000), 2, 1)]
    delete_last_commits(runner.checkpoint)
    assert run() == [(result_timestamp(1), 7, 2), (result_timestamp(9000), 2, 1)]


def test_live_rollup_rejects_non_mergeable_rate_measure(folder):
    with pytest.raises(ValueError, match="cannot be merged"):
        LiveRollup(RollupSpec(5, Measure("rate", method="avg")), folder)


def test_archive_writes_spans_and_dead_letters_exactly_once_after_crash(folder):
    topic = FakeTopic(folder, "otlp_messages")
    runner = StreamRunner(folder / "checkpoint")
    archive = span_archive(topic.stream(), folder / "archive")
    for seconds in (500, 0):
        topic.send(make_topic_rows([payload("api", seconds), None]))
        finish([archive.start(runner)])
        delete_last_commits(runner.checkpoint)
    assert sorted(to_tuples(archive.accepted().select("event_time"))) == [
        (later(0),),
        (later(500),),
    ]
    assert archive.quarantined().count() == 2
    assert (archive.folder / "outcome=accepted/day=2025-03-12").values("hour") == ["12"]


def test_configs_have_separate_watermarks_and_quarantines_and_can_be_added_on_restart(
    folder,
):
    topic = FakeTopic(folder, "span_records")
    runner = StreamRunner(folder / "checkpoint")
    json_by_id = {
        1: make_config_json(),
        2: make_config_json(["$.region"], "$.size", "max"),
    }

    def run(*records: dict) -> ConfiguredRollups:
        topic.send(records)
        configs = {
            key: JobConfig.from_json(json_by_id[key]) for key in sorted(json_by_id)
        }
        rollups = ConfiguredRollups(configs, folder / "warehouse")
        finish(rollups.start(topic.stream(), runner))
        return rollups

    first_run = run(record(0, region="eu", size=7), record(20, region="eu", size="n/a"))
    assert to_tuples(first_run.rows()) == [(1, result_timestamp(0), ["api"], 2)]
    assert to_tuples(first_run.quarantined(1)) == []
    assert to_tuples(first_run.quarantined(2).select("reason")) == [("bad_measure",)]

    json_by_id[0] = make_config_json(["$.zone"], "")
    fields = {"region": "eu", "size": 9, "zone": "z"}
    second_run = run(record(1, **fields), record(40, **fields))
    assert sorted(to_tuples(second_run.rows())) == [
        (0, result_timestamp(1), ["z"], 1),
        (1, result_timestamp(0), ["api"], 2),
        (1, result_timestamp(20), ["api"], 2),
        (2, result_timestamp(0), ["eu"], 9),
    ]

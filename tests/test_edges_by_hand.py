"""Edge-case tests that run jobs on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count

import pytest

from tests.support.builders import (
    BASE_TIME,
    at_ns,
    later,
    record,
    span,
    result_timestamp,
    trace_message,
)
from tests.support.tables import (
    NS_PER_SECOND,
    assert_same_rows,
    to_tuples,
    write_tables,
)
from tracetally.jobs.catalog import discover_jobs

JOBS = discover_jobs()
S, HOUR, DAY = NS_PER_SECOND, 3600, 86_400


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name: str, **tables: list[dict]):
        row_ids = count()
        tables["spans"] = [
            {"row_id": next(row_ids), **row} for row in tables.get("spans", [])
        ]
        return JOBS[name](
            spark, write_tables(tmp_path_factory.mktemp("rows"), **tables)
        )

    return run_job


def rates(*rows: tuple) -> list[dict]:
    return [
        {"ts": later(offset), "service": service, "cnt": cnt}
        for offset, service, cnt in rows
    ]


def make_timed_span(
    span_id: str, start: float, end: float, parent_id: str | None = None, **fields
) -> dict:
    return span(
        start, span_id=span_id, parent_span_id=parent_id, end_ns=at_ns(end), **fields
    )


def test_gap_filled_moving_average_uses_only_buckets_within_week(run):
    week_start = (datetime(2025, 3, 8) - BASE_TIME).total_seconds()
    rollups = rates(
        (week_start - 1, "a", 999),
        (week_start, "a", 180),
        (week_start + 1800, "a", 360),
    )
    rows = sorted(to_tuples(run("rate_series_filled", stored_rollups=rollups)))
    assert len(rows) == 672 and [row[2] for row in rows[:4]] == [180, 0, 360, 0]
    assert [row[4] for row in rows[:7]] == pytest.approx([1, 0.5, 1, 0.75, 0.5, 0.5, 0])


def test_top_services_break_ties_by_byte_order_and_include_unranked_in_total(run):
    rollups = rates(
        *((0, name, 1) for name in "éabcZ"), (3599, "top", 5), (HOUR, "idle", 0)
    )
    tied = [(BASE_TIME, rank, name, 1, 0.1) for rank, name in enumerate("Zabc", 2)]
    expected = [(BASE_TIME, 1, "top", 5, 0.5), *tied, (later(HOUR), 1, "idle", 0, None)]
    assert_same_rows(run("top_services_hourly", stored_rollups=rollups), expected)


def test_day_over_day_reports_missing_traffic_but_excludes_future_hours(run):
    rollups = rates((0, "a", 4), (9, "gone", 2), (HOUR, "later", 1), (DAY, "a", 6))
    first_day = [("a", BASE_TIME, 4, 0, None), ("gone", BASE_TIME, 2, 0, None)]
    second_day = [("a", later(DAY), 6, 4, 0.5), ("gone", later(DAY), 0, 2, -1.0)]
    expected = [*first_day, ("later", later(HOUR), 1, 0, None), *second_day]
    assert_same_rows(run("rate_day_over_day", stored_rollups=rollups), expected)


def test_silence_requires_gap_longer_than_30_minutes(run):
    rollups = rates(
        (0, "a", 1), (1800, "a", 0), (3601, "a", 1), (1801, "b", 1), (1800, "c", 1)
    )
    expected = [("a", later(1800), later(3601), 1801), ("c", later(1800), None, 1801)]
    assert_same_rows(run("service_silences", stored_rollups=rollups), expected)


def test_surge_must_exceed_three_times_mean_and_can_cross_midnight(run):
    midnight = 12 * HOUR
    baseline = [(60 * minute, "a", 1) for minute in range(17)]
    surges = [(midnight - 1, "a", 50), (midnight, "a", 70), (midnight + 120, "a", 60)]
    at_threshold = [(0, "b", 0), (60, "b", 0), (120, "b", 9)]
    result_df = run(
        "rate_surge_episodes", stored_rollups=rates(*baseline, *surges, *at_threshold)
    )
    expected = [
        ("a", later(midnight - 60), 2, 70, 120),
        ("a", later(midnight + 120), 1, 60, 60),
    ]
    assert_same_rows(result_df, expected)


def test_latest_rates_sum_all_rows_of_twelfth_window(run):
    rollups = rates(*((5 * n, "a", n) for n in range(13)), (9, "a", 100), (9, "a", 100))
    newer_windows = [("a", 13 - n, later(5 * n), later(5 * n), n) for n in range(2, 13)]
    result_df = run("latest_rates_per_service", stored_rollups=rollups)
    assert_same_rows(result_df, [("a", 12, later(5), later(5), 201), *newer_windows])


def test_downsampling_switches_bucket_size_at_midnight_and_preserves_peak(run):
    cutoff = 36 * HOUR
    rollups = rates(
        *(
            (cutoff + offset, "a", cnt)
            for offset, cnt in ((0, 6), (4, 6), (5, 9), (-1, 9))
        )
    )
    expected = [
        (60, later(cutoff), "a", 21, 1.75, 12),
        (HOUR, later(35 * HOUR), "a", 9, 1 / 80, 9),
    ]
    assert_same_rows(run("target_table_downsample", stored_rollups=rollups), expected)


def test_red_metrics_deduplicate_to_first_row_even_if_invalid(run):
    spans = [
        make_timed_span("a", 0, 1),
        make_timed_span("a", 0, 9, status_code=2),
        make_timed_span("b", 59, 62, status_code=2),
    ]
    result_df = run(
        "span_red_metrics",
        spans=[*spans, make_timed_span("c", 5, 4), make_timed_span("c", 5, 6)],
    )
    assert_same_rows(result_df, [(BASE_TIME, "api", "", 2, 1, 4 * S, 3 * S, 2000.0)])


def test_histogram_upper_bounds_are_inclusive_at_nanosecond_precision(run):
    durations_ns = [0, 5_000_000, 5_000_001, 10 * S, 10 * S + 1]
    result_df = run(
        "duration_histogram", spans=[span(0, end_ns=at_ns(0) + n) for n in durations_ns]
    )
    rows = sorted(
        to_tuples(result_df.select("bucket", "upper_ms", "span_count", "cumulative"))
    )
    assert rows[:3] == [(0, 5, 2, 2), (1, 10, 1, 3), (2, 25, 0, 3)]
    assert rows[10:] == [(10, 10_000, 1, 4), (11, None, 1, 5)]


def test_exemplars_break_ties_by_row_id(run):
    spans = [
        make_timed_span("z", 0, 2),
        make_timed_span("y", 1, 3),
        make_timed_span("x", 2, 4),
        make_timed_span("w", 299, 309),
    ]
    slowest = [(1, "t", "w", 10 * S), (2, "t", "z", 2 * S), (3, "t", "y", 2 * S)]
    result_df = run("slowest_span_exemplars", spans=spans)
    assert_same_rows(result_df, [(BASE_TIME, "api", *row) for row in slowest])


def test_burn_rate_threshold_is_exclusive_and_lookback_is_twelve_windows(run):
    def make_server_spans(start: int, total: int, errors: int) -> list[dict]:
        return [span(start, kind=2, status_code=2 * (n < errors)) for n in range(total)]

    spans = (
        make_server_spans(0, 125, 18)
        + make_server_spans(3300, 1, 1)
        + make_server_spans(HOUR, 1, 0)
    )
    result_df = run("error_budget_burn", spans=spans)
    expected = [
        (BASE_TIME, "api", 125, 18, 125, 18, 14.4, 14.4, False),
        (later(3300), "api", 1, 1, 126, 19, 100.0, 1900 / 126, True),
        (later(HOUR), "api", 1, 0, 2, 1, 0.0, 50.0, False),
    ]
    assert_same_rows(result_df, expected)


def test_concurrency_carries_across_hours_and_span_end_is_exclusive(run):
    intervals = [
        (0, 3 * HOUR),
        (10, 20),
        (20, 30),
        (2 * HOUR, 9000),
        (2 * HOUR, 9000),
        (5, 5),
    ]
    result_df = run(
        "peak_concurrency",
        spans=[
            make_timed_span(str(n), *interval) for n, interval in enumerate(intervals)
        ],
    )
    expected = [
        (BASE_TIME, "api", 3, 2, at_ns(10)),
        (later(2 * HOUR), "api", 2, 3, at_ns(2 * HOUR)),
    ]
    assert_same_rows(result_df, expected)


def test_cardinality_uses_last_value_of_duplicate_key_even_if_null(run):
    def make_tagged_span(start: int, *values: str | None, **fields) -> dict:
        return span(
            start,
            attributes=[{"key": "k", "value": value} for value in values],
            **fields,
        )

    spans = [
        make_tagged_span(0, "old", "x"),
        make_tagged_span(4, "x"),
        make_tagged_span(5, "x"),
        make_tagged_span(0, "x", service="web"),
    ]
    result_df = run(
        "group_field_cardinality",
        spans=[*spans, make_tagged_span(0, "y"), make_tagged_span(0, "z", None)],
    )
    assert_same_rows(result_df, [("k", 5, 2, 3, 4, 4)])


def test_service_calls_require_parent_from_another_service_in_same_trace(run):
    parent = span(0, span_id="p", service=None, start_ns=None)
    calls = [
        make_timed_span("a", 1, 3, "p", status_code=2),
        make_timed_span("b", 2, 3, "p"),
        make_timed_span("c", 300, 0, "p"),
    ]
    excluded = [
        make_timed_span("d", 1, 9, "a"),
        make_timed_span("e", 1, 9, "p", trace_id="other"),
    ]
    expected = [
        (BASE_TIME, "_unknown", "api", 2, 1, 2 * S),
        (later(300), "_unknown", "api", 1, 0, None),
    ]
    assert_same_rows(
        run("service_call_rollup", spans=[parent, *calls, *excluded]), expected
    )


def test_trace_summary_handles_multiple_roots_orphans_and_invalid_timestamps(run):
    roots = [make_timed_span("r", 5, 6, "", service="web"), make_timed_span("q", 2, 3)]
    non_roots = [
        make_timed_span("o", 4, 9, "lost", status_code=2),
        make_timed_span("b", 1, 0, "r"),
    ]
    result_df = run(
        "trace_summary",
        spans=[*roots, *non_roots, make_timed_span("x", 1, 0, "x", trace_id="loop")],
    )
    cyclic_summary = ("loop", 1, 1, 0, 0, 0, None, None, None)
    assert_same_rows(
        result_df, [("t", 4, 2, 1, 2, 1, "web", at_ns(2), 7 * S), cyclic_summary]
    )


def test_self_time_merges_overlapping_children_and_clips_to_parent(run):
    intervals = [(5, 12), (13, 16), (14, 15), (15, 17), (19, 30), (40, 50)]
    children = [
        make_timed_span(str(n), *interval, "p") for n, interval in enumerate(intervals)
    ]
    result_df = run(
        "span_self_time",
        spans=[make_timed_span("p", 10, 20, operation="parent"), *children],
    )
    assert_same_rows(
        result_df, [("api", "parent", 1, 10 * S, 3 * S), ("api", "", 6, 34 * S, 34 * S)]
    )


def test_critical_chain_follows_latest_end_and_breaks_ties_by_row_id(run):
    spans = [
        make_timed_span("r", 0, 5),
        make_timed_span("z", 3, 8, "r"),
        make_timed_span("a", 1, 8, "r"),
        make_timed_span("x", 1, 9, "a"),
    ]
    result_df = run(
        "trace_critical_chain", spans=[*spans, make_timed_span("y", 4, 6, "z")]
    )
    expected = [("r", 0, 5 * S), ("z", 1, 5 * S), ("y", 2, 2 * S)]
    assert_same_rows(result_df.select("span_id", "step", "duration_ns"), expected)


def test_error_propagation_stops_at_first_non_error_parent_and_ignores_cycles(run):
    links = [
        ("r", None, 2),
        ("a", "r", 2),
        ("b", "a", 2),
        ("ok", "r", 1),
        ("c", "ok", 2),
    ]
    links += [("x", "y", 2), ("y", "x", 2), ("z", "x", 2)]
    spans = [
        make_timed_span(span_id, 0, 1, parent_id, service=span_id, status_code=code)
        for span_id, parent_id, code in links
    ]
    result_df = run("error_origin_rollup", spans=spans)
    assert_same_rows(result_df, [("b", "r", 1, 1, 2), ("c", "c", 1, 0, 0)])


def test_blast_radius_finds_transitive_dependents_across_traces_and_cycles(run):
    spans = []
    for trace_id, (caller, callee) in zip("123", ["ab", "bc", "cb"]):
        spans += [make_timed_span("p", 0, 1, trace_id=trace_id, service=caller)]
        spans += [make_timed_span("c", 0, 1, "p", trace_id=trace_id, service=callee)]
    expected = [("b", "a", 1), ("c", "a", 2), ("c", "b", 1), ("b", "c", 1)]
    assert_same_rows(run("service_blast_radius", spans=spans), expected)


def test_lag_percentiles_use_nearest_rank(run):
    spans = [span(0, end_ns=at_ns(-lag)) for lag in range(-1, 20)]
    expected = [("api", 21, 9000, 18_000, 19_000, 19_000, 9)]
    assert_same_rows(run("ingest_lag_percentiles", spans=spans), expected)


def test_lateness_threshold_is_inclusive_and_uses_only_earlier_arrivals(run):
    records = [record(15), record(-900), {**record(4), "received_at": later(1)}]
    rows = sorted(to_tuples(run("lateness_allowance_tuning", span_records=records)))
    assert [late_count for _, _, late_count, _ in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_quality_report_counts_each_span_defect(run):
    on_time, future_dated = (
        make_timed_span(span_id, start, 20, received_at=BASE_TIME)
        for span_id, start in (("a", 10), ("b", 10.001))
    )
    invalid_spans = [
        make_timed_span("a", 2, 1, "lost"),
        make_timed_span(None, 0, 1, "a", start_ns=0),
    ]
    result_df = run(
        "span_quality_report", spans=[on_time, future_dated, *invalid_spans]
    )
    assert_same_rows(result_df, [("api", 4, 1, 1, 1, 1, 1, 1)])


def test_sum_and_min_use_only_strict_integers(run):
    values = [
        (0, 2.5),
        (1, "+2"),
        (2, "0040"),
        (3, " 5 "),
        (59.999, 2**53 + 1),
        (60, -1),
    ]
    records = [
        record(offset, http={"bytes": value}, queue={"free": value})
        for offset, value in values
    ]
    expected_sums = [
        (BASE_TIME, "api", result_timestamp(1), 2**53 + 43),
        (later(60), "api", result_timestamp(60), -1),
    ]
    assert_same_rows(run("window_sum_bytes", span_records=records), expected_sums)
    expected_min = [(BASE_TIME, "api", result_timestamp(1), -1)]
    assert_same_rows(run("window_min_headroom", span_records=records), expected_min)


def test_signed_rate_truncates_toward_zero_in_epoch_aligned_windows(run):
    start = -(at_ns(0) // S) % 7
    records = [
        record(start + offset, region="eu", queue={"delta": delta})
        for offset, delta in ((6, -13), (7, 6))
    ]
    expected = [(later(start), "eu", result_timestamp(start + 6), -1)]
    expected += [(later(start + 7), "eu", result_timestamp(start + 7), 0)]
    assert_same_rows(run("window_rate_signed", span_records=records), expected)


def test_composite_keys_with_same_concatenation_do_not_collide(run):
    records = [
        record(1, service="a_b", region="c"),
        record(2, service="a", region="b_c"),
    ] * 2
    expected = [
        (BASE_TIME, "a_b", "c", result_timestamp(1), 4),
        (BASE_TIME, "a", "b_c", result_timestamp(2), 4),
    ]
    assert_same_rows(run("window_multi_key", span_records=records), expected)


def test_windowed_aggregations_over_flat_spans(run):
    spans = [
        make_timed_span("a", 1.9, 2),
        make_timed_span("b", 4.999, 8.999),
        make_timed_span("c", 5, 0),
    ]
    expected_max = [(BASE_TIME, "api", result_timestamp(1), 4 * S)]
    assert_same_rows(run("window_max_duration", spans=spans), expected_max)
    expected_totals = [
        (BASE_TIME, result_timestamp(1), 2, 0),
        (later(5), result_timestamp(5), 1, 0),
    ]
    assert_same_rows(run("window_no_key", spans=spans), expected_totals)


def test_coarse_rates_derive_from_exact_sums_not_finer_rates(run):
    result_df = run("window_multi_resolution", spans=[span(2 * n) for n in range(30)])
    totals_df = result_df.groupBy("window_seconds").sum("span_count", "count")
    assert_same_rows(totals_df, [(5, 30, 6), (60, 30, 1), (HOUR, 30, 0), (DAY, 30, 0)])


def test_event_rollup_handles_null_group_and_null_timestamp(run):
    rows = [
        (later(7.9), '{"k": "3"}'),
        (later(8), '{"k": 4}'),
        (BASE_TIME, "{}"),
        (None, '{"k": 1}'),
    ]
    result_df = run(
        "event_table_rollup", events=[{"ts": ts, "props": props} for ts, props in rows]
    )
    assert_same_rows(result_df, [(BASE_TIME, "_unknown", result_timestamp(7), 7)])


def test_nested_batch_jobs_handle_non_string_last_service_name(run):
    [entry] = trace_message("overridden", 61.5)["resource_spans"]
    entry["resource"]["attributes"] += [
        {"key": "service.name", "value": {"int_value": 7}},
        {"key": "service.version", "value": {"string_value": "v2"}},
    ]
    entry["scope_spans"][0]["spans"].insert(0, None)
    batch = {
        "batch_id": 9,
        "received_at": BASE_TIME,
        "resource_spans": [None, entry, {}],
    }
    resources = [(9, 1, "", "not_string", 2, 1), (9, 2, "_unknown", "absent", 0, 0)]
    expected = {
        "trace_batch_unnest": [
            (9, 1, 0, 1, "", None, None, None, at_ns(61.5), later(61.5))
        ],
        "resource_service_lookup": resources,
        "window_span_count": [(later(60), "", result_timestamp(61), 1)],
        "resource_attribute_rollup": [(BASE_TIME, "", "_unknown", "v2", 1, 0)],
    }
    for name, rows in expected.items():
        assert_same_rows(run(name, trace_batches=[batch]), rows)
    [(_, index, _, body, event_ms)] = to_tuples(
        run("span_record_export", trace_batches=[batch])
    )
    assert json.loads(body) == {"service": "", "count": 2}
    assert (index, event_ms) == (0, at_ns(61.5) // 10**6)


def test_sliding_and_cascaded_windows_close_exactly_ten_seconds_after_window_end(run):
    spans = [span(0, status_code=2), span(60), span(130)]
    expected_shares = [(later(-240), "api", 1, 1, 1.0), (later(-180), "api", 2, 1, 0.5)]
    assert_same_rows(run("stream_sliding_error_share", spans=spans), expected_shares)
    batch = {
        "batch_id": 1,
        "received_at": BASE_TIME,
        **trace_message("api", *[1] * 8, 55, 70),
    }
    expected_peaks = [(BASE_TIME, "api", 2, 3, 0, 9)]
    assert_same_rows(
        run("stream_peak_rate_cascade", trace_batches=[batch]), expected_peaks
    )

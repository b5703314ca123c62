"""Tests for the query plan properties that job performance on large tables depends on."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.support.builders import make_topic_rows
from tests.support.plans import get_query_plan, steps
from tests.support.tables import make_arrow_table
from tracetally.jobs.catalog import discover_jobs
from tracetally.jobs.streams.late_records import (
    WEIGHT_PER_SERVICE,
    filter_valid_records,
)
from tracetally.sources.messages import JSON, extract_span_starts
from tracetally.sources.rejection import accepted
from tracetally.sources.tables import read_table


@pytest.fixture
def job(spark, sample_dir):
    return lambda name: discover_jobs()[name](spark, sample_dir)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trace_batch_unnest", 0),
        ("resource_service_lookup", 0),
        ("window_max_duration", 1),
        ("window_span_count", 1),
        ("span_attribute_rollup", 1),
        ("duration_histogram", 1),
        ("rollup_config_check", 1),
        ("trace_summary", 1),
        ("trace_critical_chain", 1),
        ("span_depth_and_origin", 1),
        ("service_call_rollup", 2),
        ("span_self_time", 2),
        ("latest_rates_per_service", 1),
        ("peak_concurrency", 3),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(job, name, shuffles):
    df = job(name)
    assert (steps(df, "Scan"), steps(df, "Exchange")) == (1, shuffles)


def test_rollup_uses_column_pruning_predicate_pushdown_and_partial_aggregation(job):
    plan = get_query_plan(job("window_no_key"))
    assert "ReadSchema: struct<start_ns:bigint>" in plan
    assert "GreaterThan(start_ns,0)" in plan and "partial_count" in plan


def test_nested_schema_pruning_skips_unused_span_fields(job):
    assert "spans:array<struct<start_time_unix_nano:bigint>>" in get_query_plan(
        job("window_span_count")
    )


def test_deduplication_and_ranking_apply_group_limits_before_shuffle(job):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d, Partial",
                get_query_plan(job("slowest_span_exemplars")),
            )
        )
        == 2
    )


def test_shuffles_only_latest_windows_of_each_partition(job):
    assert re.search(
        r"dense_rank\(.*\), 12, Partial",
        get_query_plan(job("latest_rates_per_service")),
    )


def test_json_is_parsed_once_regardless_of_paths_and_filters(spark, sample_dir, job):
    records_df = read_table(spark, sample_dir, "span_records")
    messages_df = read_table(spark, sample_dir, "otlp_json_messages")
    for df in (
        job("rollup_config_check"),
        filter_valid_records(records_df, WEIGHT_PER_SERVICE),
        accepted(extract_span_starts(messages_df, JSON)).filter("start_ns > 0"),
    ):
        assert get_query_plan(df).count("from_json(") == 1


@pytest.mark.parametrize(("row_group_size", "shuffles"), [(20, 1), (2, 0)])
def test_repartitions_payloads_only_with_too_few_row_groups(
    spark, tmp_path, row_group_size, shuffles
):
    table = make_arrow_table(
        "otlp_messages", make_topic_rows(bytes([n]) * 2**20 for n in range(20))
    )
    pq.write_table(
        table, tmp_path / "otlp_messages.parquet", row_group_size=row_group_size
    )
    df = read_table(spark, str(tmp_path), "otlp_messages")
    assert steps(df, "Exchange") == shuffles and df.count() == 20

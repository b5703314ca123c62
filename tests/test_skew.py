"""Tests that skewed groups are distributed across partitions without changing the results."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tests.support.answers import assert_job_result
from tests.support.builders import span
from tests.support.tables import assert_same_rows, make_dataframe, to_tuples
from tracetally.jobs.catalog import discover_jobs
from tracetally.jobs.quality.defects import count_defects
from tracetally.jobs.traces.paths import resolve_span_ancestry
from tracetally.operators import skew
from tracetally.operators.ordered import RangeSlices, with_preceding_max
from tracetally.operators.reachability import shortest_path_lengths
from tracetally.operators.skew import (
    GROUP_LIMIT_SETTING,
    SkewedGroups,
    join_many_to_many,
)
from tracetally.operators.traces import split_traces_by_size
from tracetally.session import overriding

SKEW_PRONE_JOBS = [
    "error_origin_rollup",
    "peak_concurrency",
    "service_call_rollup",
    "span_depth_and_origin",
    "span_quality_report",
    "span_self_time",
    "stream_call_pairs",
    "trace_critical_chain",
    "trace_summary",
]
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
FIXED_PARTITIONS_CONF = {
    GROUP_LIMIT_SETTING: "1000",
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.enabled": "false",
    BROADCAST_THRESHOLD_SETTING: "-1",
}


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_handles_deep_wide_cyclic_and_duplicated_traces_above_group_limit(
    spark, odd_dir, name
):
    job = discover_jobs()[name]
    low_limits_conf = {
        GROUP_LIMIT_SETTING: "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with overriding(spark, low_limits_conf):
        assert_job_result(job, job(spark, odd_dir), odd_dir)


@pytest.mark.parametrize(
    ("limit", "most_keys"), [(8, skew.MAX_BROADCAST_KEYS), (200, 0)]
)
def test_resolves_ancestry_for_long_chain_and_cycle_in_one_trace(
    spark, monkeypatch, limit, most_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    chain = [span(0, span_id=f"c{n}", parent_span_id=f"c{n - 1}") for n in range(50)]
    cycle = [
        span(0, span_id=f"r{n}", parent_span_id=f"r{(n + 1) % 30}") for n in range(30)
    ]
    short_chains = [
        span(0, span_id=f"s{n}", parent_span_id=f"s{n - 1}" if n % 3 else None)
        for n in range(600)
    ]
    with overriding(
        spark, {GROUP_LIMIT_SETTING: str(limit), BROADCAST_THRESHOLD_SETTING: "-1"}
    ):
        result_df = resolve_span_ancestry(
            make_dataframe(spark, "spans", chain + cycle + short_chains)
        )
    expected = [
        *((f"c{n}", "orphaned", n, "c0") for n in range(50)),
        *((f"r{n}", "cyclic", None, None) for n in range(30)),
        *((f"s{n}", "rooted", n % 3, f"s{n - n % 3}") for n in range(600)),
    ]
    assert_same_rows(
        result_df.select("span_id", "state", "depth", "top_span_id"), expected
    )


@pytest.mark.parametrize("traces", [1000, 6000])
def test_partition_size_stays_bounded_as_trace_count_grows(spark, traces):
    # Each trace has five rows: a root, its duplicate, two of its children and an orphan span.
    spans_df = spark.range(5 * traces).selectExpr(
        "id AS row_id",
        "string(id div 5) AS trace_id",
        "string(id % 5 % 4) AS span_id",
        "array('', '0', '0', 'lost', '')[int(id % 5)] AS parent_span_id",
        "'api' AS service",
        "1L AS start_ns",
        "2L AS end_ns",
        "timestamp_ntz'2025-03-12' AS received_at",
    )
    with overriding(spark, {GROUP_LIMIT_SETTING: "1000"}):
        regular_df, oversized_df = split_traces_by_size(spans_df)
        assignments = to_tuples(regular_df.select("trace_id", spark_partition_id()))
        assert_same_rows(
            count_defects(spans_df), [("api", 5 * traces, 0, 0, 0, 0, traces, traces)]
        )
    assert oversized_df is None and (len(assignments), len(set(assignments))) == (
        5 * traces,
        traces,
    )
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 1500


def test_lookup_distributes_hot_key_across_partitions(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000).select("id", join_key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with overriding(spark, FIXED_PARTITIONS_CONF):
        joined_df = SkewedGroups(skewed_df, ["key"]).look_up(skewed_df, lookup_df, "id")
        actual = to_tuples(joined_df.select("id", "found", spark_partition_id()))
    expected = [
        (n, 0 if n % 3 == 0 else -n if n < 20_000 else None) for n in range(30_000)
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 3000


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(900).select(join_key, col("id").alias(name)) for name in "ab"
    )
    with overriding(spark, FIXED_PARTITIONS_CONF):
        joined_df = join_many_to_many(left_df, right_df, ["key"])
        actual = to_tuples(joined_df.select("a", "b", spark_partition_id()))
    expected = [
        (a, b) for a in range(900) for b in ([a] if a % 3 else range(0, 900, 3))
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(expected) / 5
    )


def test_range_slices_stay_balanced_with_skewed_timestamps(spark):
    df = spark.range(30_000).withColumn("at", expr("if(id % 3 = 0, 77, id)"))
    slice_sizes = to_tuples(
        RangeSlices(df, ["at", "id"]).numbered(df).groupBy("slice").count()
    )
    assert max(size for _, size in slice_sizes) < 4000


def test_running_max_propagates_across_range_slices(spark):
    rng = Random(0)
    values = [position + rng.randrange(-300, 300) for position in range(2000)]
    df = spark.createDataFrame(pa.table({"place": range(2000), "value": values}))
    result_df = with_preceding_max(df, ["place"], ["value"]).select(
        "place", "earlier.value"
    )
    assert_same_rows(result_df, enumerate([None, *accumulate(values[:-1], max)]))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_distributed_and_broadcast_searches_find_shortest_paths(
    spark, max_broadcast_bytes
):
    sources, targets = zip("ab", "ab", "bc", "ca", "cd", "ad", "dd")
    edges_df = spark.createDataFrame(pa.table({"source": sources, "target": targets}))
    pairs_by_hops = {1: "ab bc ca cd ad", 2: "ac ba bd cb"}
    expected = [
        (*pair, hops) for hops, pairs in pairs_by_hops.items() for pair in pairs.split()
    ]
    assert_same_rows(shortest_path_lengths(edges_df, max_broadcast_bytes), expected)

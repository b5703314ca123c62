"""Tests for the windowed aggregation shared by all rollups."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.by_hand import group_by, to_table_timestamp, divide_toward_zero
from tests.support.tables import assert_same_rows, ms_to_datetime, to_tuples
from tracetally import GroupField, Measure, RollupSpec, rollup
from tracetally.session import overriding

EVENT_SCHEMA = pa.schema(
    {"event_ms": pa.int64(), "a": pa.string(), "b": pa.string(), "n": pa.int64()}
)
GROUPS = (GroupField("a", "$.a"), GroupField("b", "$.b"))
SUM_SPEC = RollupSpec(5, Measure("n", "$.n"), GROUPS)
MAX_INT64 = 2**63 - 1


def events(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(EVENT_SCHEMA.names, row)) for row in rows], EVENT_SCHEMA
    )
    return spark.createDataFrame(table)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(-20_000, 20_000),
            st.sampled_from(["a", "a_b"]),
            st.sampled_from(["c", "b_c"]),
            st.integers(-(2**55), 2**55),
        ),
        min_size=20,
        max_size=60,
    ),
    seconds=st.sampled_from([1, 5, 7]),
    method=st.sampled_from(["sum", "max", "min", "avg"]),
    tasks=st.integers(1, 4),
)
def test_rollup_matches_python_reference(spark, rows, seconds, method, tasks):
    expected = []
    for key, group in group_by(
        rows, lambda row: (row[0] // (seconds * 1000), *row[1:3])
    ).items():
        result = {"max": max, "min": min}.get(method, sum)(row[3] for row in group)
        result = divide_toward_zero(result, seconds) if method == "avg" else result
        window_start = ms_to_datetime(key[0] * seconds * 1000)
        expected.append(
            (window_start, *key[1:], to_table_timestamp(min(group)[0]), result)
        )
    spec = RollupSpec(seconds, Measure("n", "$.n", method), GROUPS)
    assert_same_rows(rollup(events(spark, rows).repartition(tasks), spec), expected)


def test_avg_is_per_second_rate_truncated_toward_zero(spark):
    rows = (
        [(0, "busy", "", 2)] * 13
        + [(0, "quiet", "", 2)] * 2
        + [(0, "draining", "", -9)]
    )
    rates_df = rollup(
        events(spark, rows), replace(SUM_SPEC, measure=Measure("n", "$.n", "avg"))
    )
    assert dict(to_tuples(rates_df.select("a", "n"))) == {
        "busy": 5,
        "quiet": 0,
        "draining": -1,
    }


def test_timestamp_is_earliest_event_time_with_utc_offset(spark):
    events_df = events(spark, [(-1, "a", "b", 1), (-1500, "a", "b", 1)])
    [(window_start, _, _, timestamp, _)] = to_tuples(
        rollup(events_df, replace(SUM_SPEC, utc_offset_hours=-3))
    )
    assert window_start == datetime(1969, 12, 31, 23, 59, 55)
    assert timestamp == datetime(1969, 12, 31, 20, 59, 58)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_fails_only_when_final_result_overflows_int64(spark, ansi):
    def compute_sum(*values: int) -> int:
        return (
            rollup(events(spark, [(0, "a", "b", n) for n in values]), SUM_SPEC)
            .first()
            .n
        )

    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert compute_sum(MAX_INT64, MAX_INT64, -MAX_INT64) == MAX_INT64
        assert compute_sum(-MAX_INT64, -1) == -(2**63)
        with pytest.raises(Exception, match="does not fit in 64 bits"):
            compute_sum(MAX_INT64, 1)

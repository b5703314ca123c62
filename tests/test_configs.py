"""Tests for rollup config validation, which does not require Spark."""

from __future__ import annotations

import json

import pytest

from tests.support.builders import make_config_json, with_db_fields
from tracetally import ConfigError, JobConfig, SortKey, TableSpec, span_rate_config
from tracetally.plans.job_config import read_config
from tracetally.plans.paths import JsonPath

UNKNOWN_SORT_KEYS = [
    *(
        "missing",
        "sleep(amount)",
        "toStartOfHour(group0)",
        "amount + group0",
        "amount ** 2",
    ),
    *("amount) --", "amount.amount", "toHour(timestamp, 1)", "'text'", "", "-", 7),
]


def config_with_overrides(**overrides: object) -> str:
    return json.dumps({**json.loads(make_config_json()), **overrides})


def test_default_config_is_five_second_rate_per_service():
    config = span_rate_config()
    spec = config.rollup
    assert (spec.window_seconds, spec.allowance_seconds, spec.utc_offset_hours) == (
        5,
        10,
        8,
    )
    assert (spec.measure.path, spec.measure.method) == ("$.count", "avg")
    assert config.table.column_names == ["timestamp", "service", "count"]
    timestamp_desc = SortKey("toUnixTimestamp(timestamp)", descending=True)
    assert config.table.order_by == (SortKey("service"), timestamp_desc)
    assert config.table.ttl_days == 7


@pytest.mark.parametrize(
    ("text", "status"),
    [
        *(
            (text, "not_json")
            for text in (None, "", "[]", "{", '{"windowSeconds": NaN}')
        ),
        *(
            (make_config_json(window=value), "window")
            for value in (None, 0, -5, 2.5, "5", True)
        ),
        (make_config_json(window=0, method="median"), "window"),
        (
            config_with_overrides(fields=[{"type": "grouping", "path": "$..x"}]),
            "no_measure",
        ),
        (config_with_overrides(fields="none"), "no_measure"),
        *(
            (make_config_json(["$..x"], method=name), "method")
            for name in ("median", "SUM", None)
        ),
        *(
            (make_config_json([path]), "path")
            for path in ("", "x", "$..x", "$.x[*]", "$.*", "$[-1]")
        ),
        (make_config_json(measure="$.a b"), "path"),
        (config_with_overrides(dbFields=[]), "columns"),
        (with_db_fields(("t", "DateTime"), ("s", "String"), ("n", "Int128")), "table"),
        (
            with_db_fields(("t", "DateTime64(10)"), ("s", "String"), ("n", "Int64")),
            "table",
        ),
        (with_db_fields(("t", "DateTime"), ("n", "String"), ("N", "Int64")), "table"),
        (with_db_fields(("s", "String"), ("t", "DateTime"), ("n", "Int64")), "table"),
        (make_config_json(table=""), "table"),
        *((make_config_json(orderBy=[key]), "table") for key in UNKNOWN_SORT_KEYS),
        (make_config_json(ttl=-1), "table"),
        (config_with_overrides(allowanceSeconds=-1), "clock"),
        (config_with_overrides(utcOffsetHours=19), "clock"),
        (config_with_overrides(maxAheadSeconds="60"), "clock"),
    ],
)
def test_reports_first_validation_error(text, status):
    with pytest.raises(ConfigError) as exc_info:
        JobConfig.from_json(text)
    assert exc_info.value.status == status


def test_uses_last_measure_and_ignores_unknown_field_types():
    ignored_fields = [
        {"type": "aggregating", "path": "$..x", "aggregateMethod": "median"},
        {"type": "note", "path": "anything"},
    ]
    config_json = config_with_overrides(
        fields=ignored_fields + json.loads(make_config_json())["fields"]
    )
    assert JobConfig.from_json(config_json) == JobConfig.from_json(make_config_json())


def test_sharding_requires_cluster():
    assert JobConfig.from_json(make_config_json(cluster="", shards=3)).table.shards == 1
    assert (
        JobConfig.from_json(make_config_json(cluster="ring", shards=3)).table.shards
        == 3
    )


def test_repr_omits_password():
    # This is a dummy password.
    assert "made-up" not in repr(
        JobConfig.from_json(make_config_json(password="made-up"))
    )


def test_json_path_dot_and_bracket_notation_are_equivalent():
    assert JsonPath.parse("$.http['a.b c'][2]").steps == ("http", "a.b c", 2)
    assert JsonPath.parse("$.http.bytes") == JsonPath.parse("$['http']['bytes']")


def test_table_spec_round_trips_through_json():
    table_spec = span_rate_config().table
    assert TableSpec.from_json(table_spec.to_json()) == table_spec


def test_only_invalid_settings_fall_back_to_defaults():
    invalid_json = config_with_overrides(
        utcOffsetHours=99, db={"ttl": -1, "orderBy": ["nothing", "-n"]}
    )
    config, issues = read_config(
        with_db_fields(("t", "Day"), ("T", "UInt8"), ("n", "?"), text=invalid_json)
    )
    columns = [(column.name, column.type) for column in config.table.columns]
    assert columns == [("t", "DateTime"), ("column_1", "UInt8"), ("n", "Int64")]
    assert (config.rollup.utc_offset_hours, config.table.ttl_days, len(issues)) == (
        8,
        None,
        6,
    )
    assert config.table.order_by == (SortKey("n", descending=True),)


def test_leading_minus_sorts_descending_only_when_applied_to_whole_key():
    keys = JobConfig.from_json(
        make_config_json(orderBy=["-(amount + 1)", "-amount + 1"])
    ).table.order_by
    assert keys == (SortKey("(amount + 1)", descending=True), SortKey("-amount + 1"))


@pytest.mark.parametrize("name", ["../elsewhere", "_hidden", "a=b", "é" * 200])
def test_table_name_is_sanitized_to_single_visible_directory(name):
    folder_name = JobConfig.from_json(make_config_json(table=name)).table.folder_name
    assert (
        not set(folder_name) & set("/=")
        and folder_name[0] not in "._"
        and len(folder_name) <= 120
    )

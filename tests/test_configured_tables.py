"""Tests for config tables and the names, types and sort keys that configs can declare."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.support.builders import (
    make_config_json,
    with_db_fields,
    record,
    result_timestamp,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    to_epoch_ns,
    to_tuples,
    write_tables,
)
from tracetally import JobConfig, SortKey
from tracetally.jobs.configured import configs
from tracetally.jobs.configured.rollups import (
    ConfiguredRollups,
    configured_rollups_backfill,
)
from tracetally.jobs.configured.typed import declared_column_types
from tracetally.jobs.maintenance.ageing import compact, expire

SAMPLE_TIMESTAMP = datetime(2025, 3, 12, 15, 47, 8, 900_000)


def make_config_rows(config_bodies) -> list[dict]:
    return [
        {"config_id": config_id, "body": body}
        for config_id, body in enumerate(config_bodies)
    ]


def test_check_configs_returns_one_row_per_config(spark, monkeypatch):
    monkeypatch.setattr(configs, "CONFIGS_PER_PASS", 2)
    config_bodies = [
        make_config_json(),
        make_config_json(["$.region"]),
        make_config_json(measure=""),
        *[None] * 998,
    ]
    records_df = make_dataframe(
        spark, "span_records", [record(0), record(1, count="n/a")]
    )
    result_df = configs.check_configs(
        make_dataframe(spark, "rollup_configs", make_config_rows(config_bodies)),
        records_df,
    )
    error_rows = [(config_id, "not_json", None, None) for config_id in range(3, 1001)]
    assert_same_rows(
        result_df, [(0, "ok", 1, 1), (1, "ok", 0, 2), (2, "ok", 2, 0), *error_rows]
    )


def test_backfill_runs_all_accepted_configs_and_reports_issues(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(configs, "CONFIGS_PER_PASS", 4)
    config_bodies = [
        with_db_fields(("day", "DateTime"), ("shard", "String"), ("load_id", "UInt64")),
        make_config_json(table="span-rates", orderBy=["toStartOfHour(timestamp)"]),
        make_config_json(table="../up", cluster="ring"),
        make_config_json(host="db.invalid"),
        with_db_fields(("t", "DateTime64(3)"), ("t", "Enum8"), (None, "Float64")),
        json.dumps(
            {**json.loads(make_config_json(ttl="long")), "allowanceSeconds": -1}
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        rollup_configs=make_config_rows(config_bodies),
        span_records=[record(0.5)],
    )
    status_df = configs.rollup_config_check(spark, data_dir).select("status")
    assert to_tuples(status_df) == [("ok",)] * len(config_bodies)
    result_df = configured_rollups_backfill(spark, data_dir, f"{tmp_path}/work")
    assert_same_rows(
        result_df,
        [
            (config_id, result_timestamp(0), ["api"], 2)
            for config_id in range(len(config_bodies))
        ],
    )
    [report] = tmp_path.glob("work/config_remarks/*.tsv")
    assert {line[0] for line in report.read_text().splitlines()} == set("345")
    assert "db.host" in report.read_text() and not list(
        tmp_path.rglob("outcome=parsed")
    )


@pytest.mark.parametrize(
    "names", [("Day", "shard", "generation"), ("a.b", "`c` d", "window")]
)
def test_backfill_compaction_and_expiry_preserve_arbitrary_column_names(
    spark, folder, names
):
    config_json = make_config_json(cluster="ring", orderBy=[names[1], f"-{names[0]}"])
    columns = zip(names, ("DateTime", "String", "UInt16"))
    config = JobConfig.from_json(with_db_fields(*columns, text=config_json))
    rollups = ConfiguredRollups({1: config}, folder)
    for _ in range(2):
        rollups.backfill(
            make_dataframe(spark, "span_records", [record(0), record(1), record(60)])
        )
    compact(rollups.tables[1], config.rollup)
    expire(rollups.tables[1], result_timestamp(30) + timedelta(days=7))
    [row] = rollups.tables[1].rows().toArrow().to_pylist()
    assert row == dict(zip(names, (result_timestamp(60), "api", 2)))


def test_values_invalid_for_column_type_are_quarantined_or_fail_in_strict_mode(
    spark, folder
):
    config_json = with_db_fields(
        ("t", "DateTime64(1)"), ("group", "UInt8"), ("total", "Int8")
    )
    cases = [
        (255, -128),
        ("007", 127),
        (256, 0),
        ("+1", 0),
        ("-0", 0),
        (True, 0),
        (1, 128),
    ]
    rows = [record(0.25, service=group, count=count) for group, count in cases]
    records_df = make_dataframe(spark, "span_records", rows)
    configs_by_id = {1: JobConfig.from_json(config_json)}
    rollups = ConfiguredRollups(configs_by_id, folder / "lenient")
    rollups.backfill(records_df)
    assert_same_rows(
        rollups.tables[1].rows(),
        [(result_timestamp(0.2), 255, -128), (result_timestamp(0.2), 7, 127)],
    )
    rejected_rows = [
        ("256", "0"),
        ("+1", "0"),
        ("-0", "0"),
        ("true", "0"),
        ("1", "128"),
    ]
    assert_same_rows(rollups.tables[1].misfits().drop("t"), rejected_rows)
    strict_rollups = ConfiguredRollups(configs_by_id, folder / "strict", strict=True)
    with pytest.raises(Exception, match="does not fit"):
        strict_rollups.backfill(records_df)
    with pytest.raises(Exception, match="refuses its input: bad_measure"):
        strict_rollups.backfill(
            make_dataframe(spark, "span_records", [record(0, service=1, count="n/a")])
        )


def test_declared_types_handle_int64_overflow_and_float_rounding_ties(spark, tmp_path):
    sizes = {
        "big": [2**63 - 1, 2],
        "down": [2**24 + 1],
        "up": [2**24 + 3],
        "minus": [-1],
    }
    rows = [
        record(0.123, service=service, http={"status": 200, "bytes": size})
        for service in sizes
        for size in sizes[service]
    ]
    result_df = declared_column_types(spark, write_tables(tmp_path, span_records=rows))
    sums_by_type = {
        "UInt32": {"down": 2**24 + 1, "up": 2**24 + 3},
        "UInt64": {"down": 2**24 + 1, "up": 2**24 + 3, "big": 2**63 + 1},
        "Float32": {"down": 2**24, "up": 2**24 + 4, "big": 2**63, "minus": -1},
    }
    expected = [
        (column_type, result_timestamp(0.123), service, 200, Decimal(value))
        for column_type in sums_by_type
        for service, value in sums_by_type[column_type].items()
    ]
    assert_same_rows(result_df, expected)


def test_sort_expressions_evaluate_to_expected_values(spark):
    def to_epoch_us(*datetime_parts: int) -> int:
        return to_epoch_ns(datetime(2025, *datetime_parts)) // 1000

    expected = {
        "toStartOfFiveMinutes(ts)": to_epoch_us(3, 12, 15, 45),
        "toStartOfInterval(ts, INTERVAL 2 hour)": to_epoch_us(3, 12, 14),
        "toDate(ts + INTERVAL 9 HOUR)": to_epoch_us(3, 13),
        "toMonday(ts)": to_epoch_us(3, 10),
        "toStartOfQuarter(ts)": to_epoch_us(1, 1),
        "toUnixTimestamp(ts) - toUInt32(toStartOfHour(ts))": 47 * 60 + 8,
        "toUnixTimestamp64Milli(ts) % 1000": 900,
        "ts - toStartOfMinute(ts)": 8.9,
        "toYYYYMMDD(ts)": 20250312,
        "toDayOfWeek(ts) * 10000 + toHour(ts) * 100 + toMinute(ts)": 31547,
        "intDiv(cnt, 7) * 2": -84,
        "abs(cnt) / -8": -37.5,
        "cnt * 9223372036854775807": -300 * (2**63 - 1),
        "toUInt8(cnt)": 212,
        "toInt8(cnt)": -44,
        "toUInt64(cnt)": 2**64 - 300,
        "toInt32(toFloat64(cnt) * 0.013)": -3,
        "intDiv(cnt, 0)": None,
        "length(lower(`service`)) + length(toString(cnt))": 6,
    }
    column_types = {"ts": "time", "service": "text", "cnt": "integer"}
    df = make_dataframe(
        spark, "stored_rollups", [{"ts": SAMPLE_TIMESTAMP, "service": "É", "cnt": -300}]
    )
    actual = df.select(
        *(expr(SortKey(key).in_spark_sql(column_types)[1]) for key in expected)
    ).first()
    assert dict(zip(expected, actual)) == expected

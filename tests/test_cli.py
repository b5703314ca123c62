"""Tests for the CLI, run in-process with the shared Spark session."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.support.answers import assert_job_result
from tests.support.builders import (
    make_config_json,
    payload,
    result_timestamp,
    make_topic_rows,
)
from tests.support.tables import make_arrow_table, to_tuples, write_tables
from tracetally import TargetTable
from tracetally.cli import main
from tracetally.jobs.catalog import discover_jobs


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_jobs())


def test_run_writes_job_result(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    assert main(["run", "window_no_key", "--data", sample_dir, "--output", output]) == 0
    assert_job_result(
        discover_jobs()["window_no_key"], spark.read.parquet(output), sample_dir
    )


def test_run_accepts_job_specific_options(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--data",
        sample_dir,
        "--output",
        output,
        "--period",
        "2025-03-02",
        "2025-03-03",
    ]
    assert main(["run", "rate_series_filled", *options]) == 0
    assert spark.read.parquet(output).select("bucket_start").distinct().count() == 96


def test_stream_with_work_dir_resumes_from_checkpoint(folder, tmp_path):
    (tmp_path / "job.json").write_text(make_config_json(measure=""))
    (topic := tmp_path / "otlp_messages.parquet").mkdir()
    path_args = ["--data", str(tmp_path), "--work-dir", str(tmp_path / "work")]
    for index, message in enumerate([payload("api", 0, 20), payload("api", 1, 21, 60)]):
        pq.write_table(
            make_arrow_table("otlp_messages", make_topic_rows([message])),
            topic / f"{index}",
        )
        assert (
            main(
                [
                    "run",
                    "span_rate_stream",
                    *path_args,
                    "--config",
                    f"{tmp_path}/job.json",
                ]
            )
            == 0
        )
    stored = to_tuples(TargetTable.open(folder / "work/made_up").rows())
    assert sorted(stored) == [
        (result_timestamp(0), "api", 1),
        (result_timestamp(20), "api", 2),
    ]


@pytest.mark.parametrize(
    ("text", "status", "shown"),
    [
        (make_config_json(), 0, json.dumps("made_up")),
        (make_config_json(host="db.invalid"), 0, "CREATE TABLE"),
        (make_config_json(method="median"), 2, "invalid config: method"),
    ],
)
def test_check_validates_config(tmp_path, capsys, text, status, shown):
    (tmp_path / "job.json").write_text(text)
    assert main(["check", "--config", str(tmp_path / "job.json")]) == status
    assert shown in "".join(capsys.readouterr())


def test_backfills_compacts_and_expires_table(folder, tmp_path, capsys):
    write_tables(
        tmp_path, otlp_messages=make_topic_rows([payload("api", 0, 86_400), None])
    )
    warehouse_args = ["--warehouse", folder.path]
    assert (
        main(
            [
                "backfill",
                *warehouse_args,
                "--archive",
                str(tmp_path / "otlp_messages.parquet"),
            ]
        )
        == 0
    )
    assert "1 messages quarantined" in capsys.readouterr().out
    assert main(["compact", *warehouse_args, "--day", "2025-03-13"]) == 0
    assert main(["expire", *warehouse_args, "--now", "2025-03-20T00:00"]) == 0
    assert "day=2025-03-12" in capsys.readouterr().out
    assert main(["files", *warehouse_args]) == 0
    assert (
        capsys.readouterr().out
        == f"{folder.path}/span_rates/day=2025-03-13/generation=1\n"
    )
    assert to_tuples(TargetTable.open(folder / "span_rates").rows()) == [
        (result_timestamp(86_400), "api", 0)
    ]

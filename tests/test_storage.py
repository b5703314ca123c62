"""Tests for intermediate result storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tracetally.sinks.partitioned import write_partitioned
from tracetally.storage import (
    CHECKPOINT_DIR_KEY,
    create_intermediate_folder,
    materialize,
    releasing_interim_tables,
    create_run_folder,
)


def test_each_run_gets_unique_folder_under_checkpoint_dir(spark):
    first = create_run_folder(spark, "job")
    second = create_run_folder(spark, "job")
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    stored_df = materialize(spark.range(5), first)
    assert stored_df.count() == 5 and all(
        first.path in name for name in stored_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_run_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_remember_keeps_first_written_value(folder):
    assert [folder.remember("note", text) for text in ("först", "second")] == [
        "först"
    ] * 2


def test_write_partitioned_does_not_overwrite_existing_output(spark, folder):
    stored_df = write_partitioned(
        spark.range(3).selectExpr("id", "1 AS part"), folder, ["part"]
    )
    with pytest.raises(FileExistsError):
        write_partitioned(stored_df.limit(1), folder, ["part"])
    assert stored_df.count() == 3


def test_context_manager_deletes_only_intermediate_tables_created_in_scope(spark):
    outer_folder = create_intermediate_folder(spark, "before")
    with releasing_interim_tables():
        inner_folder = create_intermediate_folder(spark, "inside")
        run_folder = create_run_folder(spark, "kept")
        for folder in (outer_folder, inner_folder, run_folder):
            folder.create()
    assert [folder.exists() for folder in (outer_folder, inner_folder, run_folder)] == [
        True,
        False,
        True,
    ]

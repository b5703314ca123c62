"""Tests that corpus operators produce the same rows and files when shuffle loss forces retries."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.losses import run_with_shuffle_loss
from tests.support.tables import assert_same_rows, to_tuples
from tracetally.llm import queries


@pytest.fixture
def small_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.benchmark_leaks,
        queries.embedding_neighbours,
        queries.quality_scores,
        queries.language_model_scores,
        queries.url_verdicts,
    ],
)
def test_rows_are_unchanged_after_shuffle_loss(spark, small_dir, query):
    expected = to_tuples(query(spark, small_dir))
    assert expected
    run_with_shuffle_loss(
        spark, lambda: assert_same_rows(query(spark, small_dir), expected)
    )


@pytest.mark.parametrize("query", [queries.token_file_index, queries.warc_index])
def test_output_files_are_unchanged_after_shuffle_loss(spark, small_dir, folder, query):
    def run_and_read_outputs() -> tuple[list[tuple], dict[str, bytes]]:
        work_dir = folder.new_child("run").path
        rows = sorted(to_tuples(query(spark, small_dir, work_dir)))
        return rows, {
            file.name: file.read_bytes() for file in Path(work_dir).glob("*shard-*")
        }

    def assert_outputs_match() -> None:
        assert run_and_read_outputs() == expected

    expected = run_and_read_outputs()
    assert all(expected)
    run_with_shuffle_loss(spark, assert_outputs_match)

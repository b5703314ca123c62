"""Tests for line deduplication, using a sequential sliding-window scan as the reference."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    with_extra_columns,
    documents,
    edge_case_documents,
    table,
)
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.common import documents as document_helpers
from tracetally.llm.dedup.lines import dedup_lines, remove_duplicate_lines
from tracetally.llm.queries import deduplicated_lines
from tracetally.session import overriding


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        non_blank = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed = set()
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[i].strip(" \t\r") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed)
    return [results[row] for row in rows]


def test_keeps_first_occurrence_and_merges_overlapping_windows(spark):
    texts = ["a b c d e", "x a b c d y c d e", "a b", "q q q q q", "c d e a b c"]
    docs = documents(spark, enumerate(text.replace(" ", "\n") for text in texts))
    actual = [
        (text, [(span["first"], span["last"]) for span in removed])
        for _, text, _, _, removed in sorted(to_tuples(dedup_lines(docs)))
    ]
    assert actual == [
        ("a\nb\nc\nd\ne", []),
        ("x\ny", [(1, 4), (6, 8)]),
        ("a\nb", []),
        ("q", [(1, 4)]),
        ("", [(0, 5)]),
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, document_helpers.MAX_BROADCAST_BYTES]
)
def test_matches_brute_force_on_random_and_edge_case_rows(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(0)
    lines = ["a", "b", "ab", "A", " a\r", "", " ", "é", "c", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    long_text = "\n".join(str(rng.randrange(30)) for _ in range(50_000))
    rows = [
        *enumerate([*texts, long_text]),
        (3, texts[3]),
        (None, texts[5]),
        *edge_case_documents(),
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            dedup_lines(documents(spark, rows)).drop("removed"),
            brute_force_line_dedup(rows),
        )


def test_deduplicates_sample_corpus_without_python_udfs(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(result.drop("removed"), brute_force_line_dedup(rows))
    assert not any(
        keyword in get_query_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_drops_fully_duplicated_documents_and_preserves_schema(spark):
    rows = [(1, "a\nb\nc", 99), (2, "a\nb\nc\n", 6), (3, "é\na\nb\nc", 7)]
    rows += [(4, None, None), (5, "", 0)]
    docs = with_extra_columns(table(spark, f"{DOCUMENT_SCHEMA}, n_chars bigint", rows))
    deduped_docs = remove_duplicate_lines(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert_same_rows(
        deduped_docs.select("doc_id", "text", "n_chars"),
        [rows[0], (3, "é", 1), *rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(dedup_lines(documents(spark, []))) == []

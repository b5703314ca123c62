"""Tests that decontamination flags injected leaks but not clean text. All items are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    WORDS,
    with_extra_columns,
    documents,
    mutate_text,
    edge_case_documents,
    random_text,
    table,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.queries import benchmark_leaks
from tracetally.llm.search.alignment import BenchmarkItem
from tracetally.llm.search.decontamination import (
    LeakSearchConfig,
    find_leaks,
    decontaminate,
)
from tracetally.llm.search.latent import TermSpace, compute_idf, compute_latent_basis
from tracetally.llm.search.passages import (
    NO_TERM,
    IncidenceMatrix,
    split_passages,
    hashes_to_terms,
    extract_words,
)

LETTERS = st.lists(st.integers(0, 3), min_size=1, max_size=80)


def benchmark(spark, rows, schema="item_id bigint, text string"):
    return with_extra_columns(table(spark, schema, rows))


@settings(deadline=None, database=None)
@given(LETTERS, LETTERS)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[-1], prev_row[j + 1]))
    assert BenchmarkItem(a, [1.0] * len(a), a).common_subsequence(b) == row[-1]


def test_passages_overlap_and_cover_full_text():
    words = extract_words(pa.array(["a b c d e f g", None, "h, H!", "i j k l"]))
    passages = split_passages(words, stride=2)
    assert list(zip(passages.text, passages.start)) == [
        (0, 0),
        (0, 2),
        (0, 4),
        (2, 0),
        (3, 0),
    ]
    terms = hashes_to_terms(words.hashes)
    expected = [
        set(terms[start:end])
        for start, end in ((0, 4), (2, 6), (4, 7), (7, 9), (9, 13))
    ]
    assert [sorted(row[row != NO_TERM]) for row in passages.terms] == list(
        map(sorted, expected)
    )


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((700, 90)) < rng.random((700, 1)) ** 3
    sparse = IncidenceMatrix(np.nonzero(dense)[1], dense.sum(axis=1))
    right = rng.normal(size=(90, 5))
    left = rng.normal(size=(700, 5))
    assert sparse.times(right) == pytest.approx(dense @ right)
    assert sparse.transposed(90).times(left) == pytest.approx(dense.T @ left)


def test_randomized_basis_approximates_full_svd(spark):
    rng = Random(0)
    texts, items = ([random_text(rng, size) for _ in range(40)] for size in (150, 20))
    docs = documents(spark, enumerate(texts))
    idf, num_passages = compute_idf(docs, 16)
    space = TermSpace.of_items(extract_words(pa.array(items)), idf)
    identity = np.eye(len(space.weights), dtype=np.float32)
    passages = space.rows(split_passages(extract_words(pa.array(texts)), 16).terms)
    inputs = passages, (space.items, space.item_norms)
    projections = [space.project(rows, norms, identity) for rows, norms in inputs]
    matrix = np.vstack(
        [projection / len(projection) ** 0.5 for projection in projections]
    )
    basis = compute_latent_basis(
        docs, space, num_passages, 16, rank=10, power_iterations=2
    )
    assert num_passages == len(projections[0]) and basis.T @ basis == pytest.approx(
        np.eye(10), abs=1e-5
    )
    assert np.linalg.norm(matrix @ basis) > 0.98 * np.linalg.norm(
        np.linalg.svdvals(matrix)[:10]
    )


@pytest.mark.parametrize("group_bytes", [30_000, 2**20])
def test_finds_copies_and_paraphrases_at_any_position(spark, group_bytes):
    rng = Random(0)
    items = [random_text(rng, rng.randrange(15, 60)) for _ in range(200)] + [
        random_text(rng, 600)
    ]

    def insert_fillers(item: str) -> str:
        return " ".join(
            f"{w} well" if n % 4 == 0 else w for n, w in enumerate(item.split())
        )

    def replace_words(item: str) -> str:
        words = item.split()
        return " ".join(
            rng.choice(WORDS) if n % 5 == 4 else w for n, w in enumerate(words)
        )

    def uppercase_and_punctuate(item: str) -> str:
        return item.upper().replace(" ", ",\n")

    transforms = [str, uppercase_and_punctuate, insert_fillers, replace_words]
    padding = ["", "ka " * 90, *(random_text(rng, size) for size in (7, 50, 300))]
    contaminated_rows = [
        (n, f"{rng.choice(padding)} {transforms[n % 4](item)} {rng.choice(padding)}")
        for n, item in enumerate(items)
    ]
    clean_texts = [random_text(rng, rng.randrange(1, 900)) for _ in range(200)]
    clean_texts += [" ".join(item.split()[::-1]) for item in items[:20]]
    clean_texts += [
        mutate_text(rng, item, len(item.split()) * 3 // 4) for item in items[:20]
    ]
    trailing_leak = (500, f"{random_text(rng, 100_000)} {items[0]}")
    docs = documents(
        spark,
        [
            *contaminated_rows,
            trailing_leak,
            *enumerate(clean_texts, 1000),
            *edge_case_documents(),
        ],
    )
    config = LeakSearchConfig(group_bytes=group_bytes)
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)), config)
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(500, 0), *((n, n) for n in range(201))]
    )


def test_reordered_question_is_flagged_only_when_answer_is_present(spark):
    parts = [" ".join(WORDS[start : start + 6]) for start in (300, 400, 500)]
    reordered = " ".join(parts[::-1])
    schema = "item_id bigint, text string, answer string"
    items = benchmark(spark, [(7, " ".join(parts), "Forty-two")], schema)
    texts = [f"{reordered}? It is forty two.", reordered, "forty two"]
    docs = documents(spark, enumerate(texts, 1))
    assert_same_rows(find_leaks(docs, items), [(1, 7, 1 / 3, 1.0, True)])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(Random(0), 30)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "last")]
    )
    docs = documents(
        spark, [(-8, item), (None, item), (None, item), *edge_case_documents()]
    )
    expected = [(doc_id, item_id) for doc_id in (-8, None) for item_id in (1, None)]
    assert_same_rows(find_leaks(docs, items).select("doc_id", "item_id"), expected)
    clean_docs = decontaminate(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id", "text"), edge_case_documents())


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, random_text(Random(0), 30))]
    assert to_tuples(find_leaks(documents(spark, []), benchmark(spark, rows))) == []
    assert to_tuples(find_leaks(documents(spark, rows), benchmark(spark, []))) == []


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark")
    expected = [
        (doc["doc_id"], item["item_id"])
        for doc in read_rows(sample_dir, "documents")
        for item in items
        if item["text"] in doc["text"]
    ]
    assert expected
    assert_same_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )

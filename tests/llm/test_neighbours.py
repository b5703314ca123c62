"""Tests for nearest-neighbour search against a brute-force inner product reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import with_extra_columns, table
from tests.support.tables import read_rows, to_tuples
from tracetally.llm.queries import embedding_neighbours
from tracetally.llm.search import neighbours
from tracetally.llm.search.hnsw import HnswGraph
from tracetally.llm.search.neighbours import (
    IndexLayout,
    build_index,
    nearest_neighbours,
)
from tracetally.storage import materialize_with_count


def vectors(spark, rows):
    return with_extra_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )


def inner_product(a: list[float], b: list[float]) -> float:
    total = 0.0
    for x, y in zip(a, b):
        total += x * y
    return total


def brute_force_neighbours(
    queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        top_k = sorted(
            (-inner_product(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("kind", ["even", "lengths", "clusters"])
def test_hnsw_has_expected_layer_sizes_and_90_percent_recall(kind):
    rng = np.random.default_rng(0)
    layout = IndexLayout()
    points = rng.normal(size=(3100, 32))
    if kind == "lengths":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
    if kind == "clusters":
        points = (
            rng.normal(size=(12, 32))[rng.integers(0, 12, len(points))] + points / 20
        )
    queries = points[:100]
    indexed_points = points[100:]
    original_graph = HnswGraph.build(indexed_points, layout.degree, layout.beam)
    graph = HnswGraph.from_flat(indexed_points, original_graph.flat(), layout.degree)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    ground_truth = np.argsort(-queries @ indexed_points.T, axis=1)[:, :20]
    assert (
        np.mean(
            [np.isin(*pair) for pair in zip(ground_truth, graph.search(queries, 64))]
        )
        >= 0.9
    )


def test_handles_ties_duplicates_mixed_dimensions_and_invalid_vectors(spark, folder):
    valid_rows = [
        *((vec_id, [1.0, 0.5]) for vec_id in range(100, 160)),
        *((vec_id, [vec_id % 3 - 1.0, 2.0]) for vec_id in range(9)),
        (50, [2.0**100, -(2.0**100)]),
        (60, [1.0, 2.0, 3.0]),
        (61, [-1.0, -2.0, -3.0]),
        (62, [4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = vectors(
        spark,
        [
            *valid_rows,
            *valid_rows[:3],
            *enumerate(invalid_vectors, 70),
            (None, [9.0, 9.0]),
        ],
    )
    build_index(df, folder / "index", IndexLayout(min_shards=2))
    actual = nearest_neighbours(
        folder / "index", df, 5, skip_own_id=True, block_values=2000
    )
    assert sorted(to_tuples(actual)) == sorted(
        brute_force_neighbours(valid_rows, valid_rows, 5)
    )


def test_task_processes_multiple_blocks_and_shards(spark, folder):
    points = list(
        enumerate((np.random.default_rng(0).integers(1, 99, (80, 4)) / 4).tolist())
    )
    df = vectors(spark, points)
    build_index(df, folder / "index")
    actual = nearest_neighbours(
        folder / "index", df, 5, skip_own_id=True, block_values=1000
    )
    assert sorted(to_tuples(actual)) == sorted(
        brute_force_neighbours(points, points, 5)
    )


def test_search_waves_bound_candidates_and_match_brute_force_with_ties(
    spark, folder, monkeypatch
):
    original_search = neighbours._search
    row_counts = []

    def search_and_count(*args):
        candidates, row_count = materialize_with_count(
            original_search(*args), folder.new_child("found")
        )
        row_counts.append(row_count)
        return candidates

    monkeypatch.setattr(neighbours, "_search", search_and_count)
    monkeypatch.setattr(neighbours, "_WAVE_GROWTH", 3)
    values = np.random.default_rng(0).integers(-4, 5, (600, 4)) + 0.5
    values[::3] = 4.5
    points, k = list(enumerate(values.tolist())), 5
    queries = points[::10]
    build_index(vectors(spark, points), folder / "index", IndexLayout(min_shards=27))
    actual = nearest_neighbours(
        folder / "index",
        vectors(spark, queries),
        k,
        skip_own_id=True,
        block_values=2000,
    )
    assert sorted(to_tuples(actual)) == sorted(
        brute_force_neighbours(queries, points, k)
    )
    assert len(row_counts) == 3 and max(row_counts) <= 4 * k * len(queries)


def test_empty_index_or_queries_return_no_rows(spark, folder):
    single_row_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    for name, indexed_df, query_df in (
        ("empty", empty_df, single_row_df),
        ("filled", single_row_df, empty_df),
    ):
        build_index(indexed_df, folder / name)
        assert to_tuples(nearest_neighbours(folder / name, query_df, 5)) == []
    assert to_tuples(nearest_neighbours(folder / "filled", single_row_df, 5)) == [
        (1, 1, 1, 1.0)
    ]


def test_recall_and_exact_scores_on_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_neighbours(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    actual = to_tuples(embedding_neighbours(spark, sample_dir))
    assert len(actual) == len(expected)
    unranked = [
        {(query_id, *hit) for query_id, _, *hit in results}
        for results in (actual, expected)
    ]
    assert len(unranked[0] & unranked[1]) >= 0.98 * len(expected)

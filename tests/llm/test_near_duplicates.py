"""Tests for BagMinHash and near-duplicate clustering against an all-pairs reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    mutate_text,
    edge_case_documents,
    random_text,
    table,
)
from tests.support.tables import assert_same_rows, to_tuples
from tracetally.llm.common.arrays import lengths_to_offsets
from tracetally.llm.dedup import linking
from tracetally.llm.dedup.bag_minhash import (
    Bags,
    pairwise_intersection_sizes,
    compute_signatures,
)
from tracetally.llm.dedup.components import connected_components
from tracetally.llm.dedup.linking import connect_within_groups
from tracetally.llm.dedup.near import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tracetally.llm.dedup.prefix_filter import split_large_groups


def bag(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    bags = [bag(text) for _, text in rows]
    sizes = [counts.total() for counts in bags]

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        return 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)

    edges = [
        pair for pair in combinations(range(len(rows)), 2) if is_near_duplicate(*pair)
    ]
    clusters = [
        [rows[n][0] for n in component]
        for component in find_connected_components(range(len(rows)), edges)
    ]
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in clusters
        for doc_id in ids
    ]


def corpus() -> list[tuple]:
    """Build variants around the similarity threshold, a chain, a shared passage and repeated shingles."""
    rng = Random(0)
    base = random_text(rng, 200)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 150)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    boundary_texts = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (104, 84, 67)
    ]
    texts = [
        *(mutate_text(rng, base, rng.randrange(8)) for _ in range(70)),
        *[base.upper()] * 30,
        *chain,
        *boundary_texts,
        *(f"{passage} {random_text(rng, 25)}" for _ in range(30)),
        *("la " * repeats for repeats in (100, 110, 300)),
        *(random_text(rng, rng.randrange(1, 80)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [10]),
        ([3, 30], [20, 7]),
        ([1] * 40 + [900], [1] * 40 + [700]),
        ([5, 6, 7], [7, 6, 5]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    trials, slots = 300, 128
    elements = np.random.default_rng(0).integers(
        0, 2**64, trials * len(first), np.uint64
    )
    offsets = lengths_to_offsets([len(first)] * trials)
    a, b = (
        compute_signatures(Bags(elements, np.tile(w, trials), offsets), slots)
        for w in (first, second)
    )
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (a == b).mean(axis=1)
    variance = jaccard * (1 - jaccard) / slots
    assert abs(estimates.mean() - jaccard) < 4 * (variance / trials) ** 0.5
    assert estimates.var() == pytest.approx(variance, rel=0.3)


def test_signatures_are_independent_of_batching():
    texts = pa.array([text for _, text in corpus()])
    batched = compute_signatures(SimilarityConfig().bags(texts), 160)
    for row in range(0, len(texts), 5):
        assert (
            compute_signatures(SimilarityConfig().bags(texts[row : row + 1]), 160)
            == batched[row]
        ).all()


@pytest.mark.parametrize(("bands", "needed"), [(32, 102), (64, 220)])
def test_candidate_pairs_require_enough_matching_slots(bands, needed):
    rng = np.random.default_rng(0)
    similarity = SimilarityConfig(bands=bands)
    signatures = (rng.random((150, similarity.slots)) < rng.random((150, 1))).astype(
        "<u2"
    )
    expected = (signatures[:, None] == signatures).sum(axis=2) >= needed
    assert (
        similarity.plausible([row.tobytes() for row in signatures]) == expected
    ).all()


def test_intersection_sizes_count_repeated_shingles():
    texts = [text for _, text in corpus()[:60]] + ["la " * 9, "la " * 20, None]
    bags = list(map(bag, texts))
    expected = [[(a & b).total() for b in bags] for a in bags]
    assert (
        pairwise_intersection_sizes(SimilarityConfig().bags(pa.array(texts))).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=12, block_shingles=2400)],
)
def test_clusters_match_brute_force_across_block_sizes(spark, similarity):
    rows = corpus()
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), similarity),
        brute_force_near_duplicates(rows),
    )


def test_clusters_match_brute_force_when_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(linking, "_MAX_OUTER_BLOCKS", 0)
    rng = Random(2)
    passage = random_text(rng, 104)
    prefixed_texts = [
        f"{passage} {random_text(rng, rng.randrange(14, 70))}" for _ in range(150)
    ]
    texts = [
        passage,
        *prefixed_texts,
        *(mutate_text(rng, text, 3) for text in prefixed_texts[:40]),
    ]
    rows = [*enumerate(texts, start=1000), *corpus()]
    similarity = SimilarityConfig(block_documents=12, block_shingles=2400)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), similarity),
        brute_force_near_duplicates(rows),
    )


def regrouped(folder, sets: list[set[int]], max_holders: int) -> list[dict[int, bool]]:
    """Split one group of sets and return ``{set index: is_anchor}`` per non-singleton subgroup."""
    index_by_node = {Random(index).getrandbits(63): index for index in range(len(sets))}
    shingle_rows = [
        (node, len(sets[n]), item)
        for node, n in index_by_node.items()
        for item in sets[n]
    ]
    members = table(
        folder.spark, "group long, node long", [(7, node) for node in index_by_node]
    )
    shingles = table(folder.spark, "node long, size long, item long", shingle_rows)
    groups = defaultdict(dict)
    for group, node, is_anchor in to_tuples(
        split_large_groups(members, shingles, 0.8, max_holders, folder)
    ):
        groups[group][index_by_node[node]] = is_anchor
    return [group for group in groups.values() if len(group) > 1]


def test_splitting_large_group_preserves_all_similar_pairs(folder):
    rng = Random(0)
    probabilities = [0.95] * 6 + [0.5] * 3 + [0.1] * 12
    sets = [
        {n for n, p in enumerate(probabilities) if rng.random() < p} for _ in range(300)
    ]
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    }
    groups = regrouped(folder, sets, max_holders=50)
    assert len(similar_pairs) > 500
    assert similar_pairs <= {
        pair for group in groups for pair in combinations(sorted(group), 2)
    }


def test_split_groups_only_near_duplicates_despite_shared_passage(folder):
    passage = set(range(-100, 0))
    suffix_lengths = [5, 20, 21, 25, 26, *[40] * 200]
    sets = [
        passage | set(range(100 * n, 100 * n + length))
        for n, length in enumerate(suffix_lengths)
    ]
    groups = regrouped(folder, [*sets, sets[-1] | {-999}], max_holders=10)
    assert sorted(groups, key=min) == [{0: True, 1: False}, {204: False, 205: False}]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = Random(1)
    text = random_text(rng, 300)
    edge_cases = edge_case_documents()
    docs = documents(
        spark, [(None, text), (5, text), (3, mutate_text(rng, text, 1)), *edge_cases]
    )
    deduped_docs = remove_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    expected = [3, -3, -4, -5, -6, -7, -8, -8, None, -(2**63), 2**63 - 1]
    assert_same_rows(
        deduped_docs.select("doc_id", "key"), [(doc_id, "key") for doc_id in expected]
    )


def test_empty_input_returns_no_clusters(spark):
    assert to_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_large_group_is_processed_in_blocks_without_losing_connectivity(spark, folder):
    def within_one(values) -> np.ndarray:
        assert len(values) < 300
        return np.abs(np.subtract.outer(values, values)) <= 1

    values = [0] * 2000 + list(range(1, 60)) + list(range(100, 400, 3)) + [500, 501]
    members = table(
        spark, "group long, node long, cost int", [(7, n, 1) for n in range(2161)]
    )
    payloads = table(spark, "node long, payload long", enumerate(values))
    labels = to_tuples(
        connect_within_groups(members, payloads, within_one, 100, folder)
    )
    assert sorted(Counter(label for _, label in labels).values()) == [2, 2059]


@pytest.mark.parametrize("max_task_edges", [25, 10_000])
def test_connected_components_on_chains_stars_and_loops(spark, folder, max_task_edges):
    rng = Random(0)
    edges = [(n, n + 1) for n in range(100)] + [(-1, -n) for n in range(1, 50)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    result = connected_components(
        table(spark, "a long, b long", edges), folder, max_task_edges
    )
    labels = dict(to_tuples(result))
    components = {
        frozenset(n for n in labels if labels[n] == root) for root in labels.values()
    }
    assert components == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(labels[label] == label for label in labels.values())

"""BagMinHash (Ertl, KDD 2018): multiset signatures for estimating weighted Jaccard similarity.

Weights are discretized into levels 1, 2, 3, ..., which is exact for counts. Each element has a
Poisson process of rate 1 per level, and a bag includes the levels up to the element's weight.
Each point is assigned to a random signature slot, which keeps the bag's earliest point. Two bags
match in a slot if the earliest point of their union belongs to both, which happens with
probability sum(min) / sum(max).

Levels are the leaves of a binary tree, and a node's process is the sum of its children's. Points
are sampled at the nodes 1, 2, 3-4, 5-8, ... and assigned to a leaf using random bits, so a weight
``w`` needs ``log2(w)`` processes. A process stops once it can no longer update any slot.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tracetally.llm.common.arrays import (
    GOLDEN_GAMMA,
    count_by_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    spans,
)
from tracetally.llm.common.words import Words

_LABEL_MASK = np.uint64(0xFFFF)
_NO_POINT = np.iinfo(np.uint64).max
_POINTS_PER_BATCH = 2**18
_MATRIX_CELLS = 2**21


class Bags(NamedTuple):
    """Non-empty multisets. The sorted ``elements`` of bag ``i`` start at ``offsets[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each bag's elements and weights."""
        hashes = mix64(self.elements ^ self.weights.view(np.uint64) * GOLDEN_GAMMA)
        return np.add.reduceat(hashes, self.offsets[:-1]).view(np.int64)

    def items(self) -> np.ndarray:
        """Expand the bags into concatenated sets, with a distinct item per element occurrence."""
        return np.repeat(self.elements, self.weights) + concat_ranges(
            0, self.weights
        ).view(np.uint64)

    def part(self, start: int, stop: int) -> Bags:
        """Return the bags in the index range ``[start, stop)``."""
        span = slice(self.offsets[start], self.offsets[stop])
        offsets = self.offsets[start : stop + 1] - span.start
        return Bags(self.elements[span], self.weights[span], offsets)


def build_shingle_bags(words: Words, shingle_words: int) -> Bags:
    """Build each text's bag of ``shingle_words``-word shingles. A shorter text is one shingle."""
    counts = np.diff(words.offsets)
    starts = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        shingles *= GOLDEN_GAMMA
        shingles += padded[offset : offset + len(shingles)]
    counts = np.maximum(counts - shingle_words + 1, 1)
    return Bags(
        *count_by_row(
            shingles[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
        )
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return each bag's signature: the random 16-bit label of the earliest point in each slot."""
    points_per_bag = int(_estimate_points_needed(num_slots))
    cost_offsets = bags.offsets + np.arange(len(bags.offsets)) * points_per_bag
    chunks = [
        _find_earliest_points(bags.part(*span), num_slots)
        for span in spans(cost_offsets, _POINTS_PER_BATCH)
    ]
    return (np.concatenate(chunks) & _LABEL_MASK).astype("<u2")


def pairwise_intersection_sizes(bags: Bags) -> np.ndarray:
    """Return a square matrix of exact multiset intersection sizes for all pairs of bags."""
    items, sizes = bags.items(), bags.sizes()
    order = np.argsort(items)
    items = items[order]
    bag_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.concatenate([[False], items[1:] == items[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    bag_indices = bag_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    num_columns = int(columns.max(initial=-1)) + 1
    block_width = max(1, min(num_columns, _MATRIX_CELLS // len(sizes)))
    for start in range(0, num_columns, block_width):
        span = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((len(sizes), block_width), np.float32)
        incidence[bag_indices[span], columns[span] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


class _PoissonProcesses(NamedTuple):
    """Tree nodes spanning ``rate`` levels each, of which the first ``owned`` belong to ``bag``."""

    bag: np.ndarray
    seed: np.ndarray
    rate: np.ndarray
    owned: np.ndarray


def _estimate_points_needed(num_slots: int) -> float:
    """Estimate the number of points needed to fill every slot with about 90% probability."""
    return num_slots * (np.log(num_slots) + 2.3)


def _find_earliest_points(bags: Bags, num_slots: int) -> np.ndarray:
    """Sample points up to a time horizon, extending it for bags that still have an empty slot."""
    node_counts = np.frexp(bags.weights - 1)[1] + 1
    height = concat_ranges(0, node_counts)
    level_offsets = (1 << height) >> 1
    processes = _PoissonProcesses(
        bag=np.repeat(offsets_to_row_indices(bags.offsets), node_counts),
        seed=mix64(np.repeat(bags.elements, node_counts) + height.view(np.uint64)),
        rate=np.maximum(level_offsets, 1),
        owned=np.repeat(bags.weights, node_counts) - level_offsets,
    )
    horizons = _estimate_points_needed(num_slots) / bags.sizes()
    earliest = np.full((len(horizons), num_slots), _NO_POINT)
    while len(processes.bag):
        _draw_points(processes, horizons[processes.bag], earliest)
        has_empty_slot = (earliest == _NO_POINT).any(axis=1)[processes.bag]
        processes = _PoissonProcesses(*(column[has_empty_slot] for column in processes))
        horizons *= 1.5
    return earliest


def _draw_points(
    processes: _PoissonProcesses, horizons: np.ndarray, earliest: np.ndarray
) -> None:
    """Update ``earliest`` in place with sampled points: times with a label in the low bits."""
    num_slots = earliest.shape[1]
    active = np.arange(len(horizons))
    last_times = np.zeros(len(horizons))
    num_drawn = 0
    while len(active):
        batch_size = 1 + num_drawn // 4
        counters = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix64(processes.seed[active] + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        intervals = -np.log(uniform) / processes.rate[active]
        times = last_times + (intervals.cumsum(axis=0) if batch_size > 1 else intervals)
        within_horizon = times < horizons[active]

        point_indices = np.flatnonzero(within_horizon)
        process_indices = np.tile(active, batch_size)[point_indices]
        hashes = mix64(random_bits.take(point_indices))
        level = hashes.view(np.int64) & (processes.rate[process_indices] - 1)
        slot = (hashes >> np.uint64(32)).view(np.int64) * num_slots >> 32
        point = (
            times.take(point_indices).view(np.uint64) & ~_LABEL_MASK
            | mix64(hashes) & _LABEL_MASK
        )
        point[level >= processes.owned[process_indices]] = _NO_POINT
        np.minimum.at(
            earliest.ravel(), processes.bag[process_indices] * num_slots + slot, point
        )

        still_active = np.flatnonzero(within_horizon[-1])
        active = active[still_active]
        last_times = times[-1, still_active]
        num_drawn = num_drawn + batch_size

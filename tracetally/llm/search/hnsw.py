"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) for inner product search.

Node ids are assigned in random order, and each layer contains the first sixteenth of the layer
below. A layer is one flat array with a fixed number of neighbour slots per node, padded with -1.
Inserts and searches are batched so that they run as vectorised array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LAYER_RATIO = 16
_BATCH_SIZE = 256
_EMPTY_NODE = -1
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph of float32 ``vectors`` and per-layer adjacency arrays, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build a graph from randomly ordered vectors, doubling ``degree`` in the bottom layer."""
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(
            _scale_to_float32(vectors),
            [np.full(shape, _EMPTY_NODE, np.int32) for shape in shapes],
        )
        start = 0
        while start < len(vectors):
            # Split batches at layer boundaries so all nodes in a batch belong to the same layers.
            stop = min(
                start + _BATCH_SIZE, *(size for size, _ in shapes if size > start)
            )
            graph._insert(start, stop, beam_width)
            start = stop
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        """Restore a graph from the ``neighbours`` array returned by :meth:`flat`."""
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(
            neighbours, np.cumsum([size * slots for size, slots in shapes])[:-1]
        )
        return cls(
            _scale_to_float32(vectors),
            [part.reshape(shape) for part, shape in zip(parts, shapes)],
        )

    def flat(self) -> np.ndarray:
        """Flatten the adjacency arrays of all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, best first and padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in reversed(self.layers[1:]):
                nodes = self._beam_search(layer, batch, nodes, 1)
            results.append(self._beam_search(self.layers[0], batch, nodes, beam_width))
        return np.concatenate(results)

    def _insert(self, start: int, stop: int, beam_width: int) -> None:
        new_nodes = np.arange(start, stop)
        batch = self.vectors[start:stop]
        pairwise_scores = batch @ batch.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        peers = new_nodes[
            np.argsort(-pairwise_scores, axis=1)[
                :, : min(beam_width, len(new_nodes) - 1)
            ]
        ]
        nodes = np.zeros((len(new_nodes), 1 if start else 0), np.int64)
        for layer in reversed(self.layers):
            in_layer = len(layer) >= stop
            if start:
                nodes = self._beam_search(
                    layer[:start], batch, nodes, beam_width if in_layer else 1
                )
            if in_layer and stop > 1:
                layer[new_nodes] = self._choose(
                    new_nodes, np.hstack([nodes, peers]), beam_width, layer.shape[1]
                )
                self._link_back(layer, new_nodes)

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Expand each query's best unexpanded node until its top ``beam_width`` are all expanded.

        Every node has an implicit edge to the next node id, so pruning cannot disconnect the graph.
        """
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], entry_points] = visited[:, _EMPTY_NODE] = True
        beam = np.full((len(queries), beam_width), _EMPTY_KEY)
        beam[:, : entry_points.shape[1]] = np.sort(
            self._ranked(queries, entry_points), axis=1
        )
        while True:
            next_slot = (beam[active] & 1).argmin(axis=1)
            is_unexpanded = beam[active, next_slot] & 1 == 0
            active = active[is_unexpanded]
            next_slot = next_slot[is_unexpanded]
            if not len(active):
                return _decode_node_ids(beam)
            beam[active, next_slot] |= 1
            expanded = _decode_node_ids(beam[active, next_slot])
            neighbours = np.column_stack([layer[expanded], (expanded + 1) % len(layer)])
            neighbours[(neighbours[:, :-1] == neighbours[:, -1:]).any(axis=1), -1] = (
                _EMPTY_NODE
            )
            neighbours[visited[active[:, None], neighbours]] = _EMPTY_NODE
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [beam[active], self._ranked(queries[active], neighbours)]
            )
            merged.sort(axis=1)
            beam[active] = merged[:, :beam_width]

    def _ranked(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack the score, node id and an "expanded" flag bit into keys that sort best first."""
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        bits = (-scores).view(np.int32)
        sortable_bits = (bits ^ (bits >> 31) & 0x7FFFFFFF).astype(np.int64)
        return np.where(
            nodes == _EMPTY_NODE, _EMPTY_KEY, sortable_bits << 32 | nodes << 1
        )

    def _choose(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        max_candidates: int,
        slots: int,
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Prefer candidates that are closer to the base node than to any neighbour already selected.
        """
        base_vectors = self.vectors[base_nodes]
        nodes = _decode_node_ids(
            np.sort(self._ranked(base_vectors, candidates), axis=1)[:, :max_candidates]
        )
        vectors = self.vectors.take(nodes, axis=0)
        base_scores = (vectors @ base_vectors[:, :, None]).transpose(0, 2, 1)
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1)) > base_scores
        )
        pruned = nodes == _EMPTY_NODE
        for rank in range(nodes.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        order = np.argsort(pruned, axis=1, kind="stable")[:, :slots]
        selected = np.full((len(base_nodes), slots), _EMPTY_NODE)
        selected[:, : order.shape[1]] = np.take_along_axis(nodes, order, axis=1)
        return selected

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges from the top half of each new node's neighbours, then prune again."""
        slots = layer.shape[1]
        targets = layer[new_nodes, : slots // 2].ravel()
        sources = np.repeat(new_nodes, slots // 2)
        is_new_edge = (targets != _EMPTY_NODE) & ~(
            layer[targets] == sources[:, None]
        ).any(axis=1)
        order = np.argsort(targets[is_new_edge], kind="stable")
        targets = targets[is_new_edge][order]
        sources = sources[is_new_edge][order]
        base_nodes, offsets, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        by_count = np.argsort(counts, kind="stable")
        for start in range(0, len(base_nodes), _BATCH_SIZE):
            rows = by_count[start : start + _BATCH_SIZE]
            positions = np.arange(counts[rows].max())
            incoming = sources.take(offsets[rows, None] + positions, mode="clip")
            incoming[positions >= counts[rows, None]] = _EMPTY_NODE
            candidates = np.hstack([layer[base_nodes[rows]], incoming])
            layer[base_nodes[rows]] = self._choose(
                base_nodes[rows], candidates, 2 * slots, slots
            )


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while num_nodes := num_nodes // _LAYER_RATIO:
        shapes.append((num_nodes, degree))
    return shapes


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32, scaling uniformly to avoid overflow and preserve inner product order."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _EMPTY_KEY, _EMPTY_NODE, (keys & 0xFFFFFFFF) >> 1)

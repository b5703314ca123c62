"""Cluster matching members within groups of any size, without materializing all pairs.

Each task compares the members of a bounded-size block as a matrix and emits only a spanning
forest. Larger groups are split into several blocks, with a few anchor members replicated to each,
so a large cluster of similar members is connected in one linear pass. Only members still outside
their group's largest component are then compared against the other blocks. Skipped pairs are
already connected, so the components are identical to those of an all-pairs comparison per group.

The cost stays linear as long as those remaining members fit in a few blocks. Otherwise the group
is *oversized*, and the caller can split it into subgroups based on the match criteria.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tracetally.llm.common.documents import materialize_for_join
from tracetally.llm.common.tasks import Batches, map_batches, iter_tuples
from tracetally.llm.dedup.components import (
    connected_components,
    label_components_locally,
)
from tracetally.storage import Folder, materialize, materialize_with_count

MatchFn = Callable[[Sequence], np.ndarray]
RegroupFn = Callable[[DataFrame], DataFrame]

_NUM_ANCHORS = 8
_MAX_OUTER_BLOCKS = 2


def connect_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    match_fn: MatchFn,
    block_cost: int,
    scratch: Folder,
    regroup_fn: RegroupFn | None = None,
) -> DataFrame:
    """Return ``node`` and component ``label`` for nodes that match another node in any group.

    ``members_df`` has ``group``, ``node`` and ``cost``, and a node may belong to many groups. Each
    block has a total cost of about ``block_cost``, and an optional ``anchor`` column replicates a
    member to all blocks of its group. ``match_fn`` maps a block's payloads, taken from
    ``payloads_df (node, payload)``, to a boolean adjacency matrix. ``regroup_fn`` splits oversized
    groups ``(group, node)`` into subgroups ``(group, node, anchor)`` that preserve every required
    pair. The result is materialized under ``scratch``.
    """
    sizes_df = members_df.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("cost") / block_cost).alias("blocks")
    )
    sizes_df, num_split_groups = materialize_with_count(
        sizes_df.filter(col("size") > 1), scratch.new_child("groups"), col("blocks") > 1
    )
    members_df = materialize(
        members_df.join(sizes_df, "group"), scratch.new_child("members")
    )

    def compute_components(edges_df: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges_df, scratch), scratch.new_child("labels")
        )

    labels_df = compute_components(
        _build_spanning_forest(_build_anchor_tiles(members_df), payloads_df, match_fn)
    )
    if not num_split_groups:
        return labels_df

    is_oversized = col("outer") > _MAX_OUTER_BLOCKS if regroup_fn else lit(False)
    unresolved_df = _find_unresolved_groups(
        members_df.filter(col("blocks") > 1), labels_df, block_cost, scratch
    )
    unresolved_df, num_oversized_rows = materialize_with_count(
        unresolved_df, scratch.new_child("unsettled"), is_oversized
    )
    pairwise_df = unresolved_df.filter(~is_oversized)
    extra_edge_dfs = []
    if not pairwise_df.isEmpty():
        extra_edge_dfs.append(
            _build_spanning_forest(
                _build_comparison_tiles(pairwise_df), payloads_df, match_fn
            )
        )
    if num_oversized_rows:
        subgroups_df = _regroup_large_groups(
            unresolved_df.filter(is_oversized), regroup_fn, scratch
        )
        extra_edge_dfs.append(
            connect_within_groups(
                subgroups_df, payloads_df, match_fn, block_cost, scratch
            )
        )
    if not extra_edge_dfs:
        return labels_df
    return compute_components(
        reduce(DataFrame.union, extra_edge_dfs, labels_df.toDF("a", "b"))
    )


def _hash_bucket(num_buckets: Column | str, draw: int = 0) -> Column:
    return pmod(xxhash64(lit(draw), "node"), num_buckets)


def _build_anchor_tiles(members_df: DataFrame) -> DataFrame:
    # Cap the anchor count so anchors do not dominate blocks that hold only a few large members.
    is_anchor = _hash_bucket("size", draw=1) < least(
        lit(_NUM_ANCHORS), col("size") / col("blocks")
    )
    if "anchor" in members_df.columns:
        is_anchor |= col("anchor")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tiles = when(is_anchor, all_blocks).otherwise(array(_hash_bucket("blocks")))
    return members_df.select("group", explode(tiles).alias("tile"), "node")


def _find_unresolved_groups(
    members_df: DataFrame, labels: DataFrame, block_cost: int, scratch: Folder
) -> DataFrame:
    """Return the members, with their ``label``, of groups that contain multiple components.

    ``main`` labels the group's largest component by cost. ``inner`` is the number of blocks it
    needs, and ``outer`` is the number needed by all other components.
    """
    labeled_df = members_df.join(labels, "node", "left").select(
        "group", "node", "cost", coalesce("label", "node").alias("label")
    )
    labeled_df = materialize(labeled_df, scratch.new_child("labelled"))
    component_costs_df = labeled_df.groupBy("group", "label").agg(
        F.sum("cost").alias("cost")
    )
    layout_df = component_costs_df.groupBy("group").agg(
        F.max(struct("cost", "label"))["label"].alias("main"),
        ceil(F.max("cost") / block_cost).alias("inner"),
        ceil((F.sum("cost") - F.max("cost")) / block_cost).alias("outer"),
    )
    layout_df = materialize_for_join(
        layout_df.filter(col("outer") > 0), scratch.new_child("layout")
    )
    return labeled_df.join(layout_df, "group")


def _build_comparison_tiles(unresolved_df: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the main component with its group's other blocks."""
    inner = col("inner")
    outer = col("outer")
    in_main_component = col("label") == col("main")
    block_id = when(in_main_component, outer + _hash_bucket(inner)).otherwise(
        _hash_bucket(outer)
    )
    candidate_blocks = sequence(
        lit(0), when(in_main_component, outer).otherwise(outer + inner) - 1
    )
    block_pairs_df = unresolved_df.select(
        "*",
        block_id.alias("own"),
        explode(array_remove(candidate_blocks, block_id)).alias("other"),
    )
    tile = least("own", "other") * (outer + inner) + greatest("own", "other")
    return block_pairs_df.select("group", tile.alias("tile"), "node")


def _regroup_large_groups(
    oversized_df: DataFrame, regroup_fn: RegroupFn, scratch: Folder
) -> DataFrame:
    """Split oversized groups and return the members of subgroups not yet fully connected."""
    nodes_df = oversized_df.select("node", "cost", "label").distinct()
    members_df = regroup_fn(oversized_df.select("group", "node")).join(nodes_df, "node")
    members_df = materialize(members_df, scratch.new_child("regrouped"))
    groups_df = members_df.groupBy("group").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    unresolved_df = materialize_for_join(
        groups_df.filter("is_mixed"), scratch.new_child("mixed")
    )
    return members_df.drop("label").join(unresolved_df, "group", "left_semi")


def _build_spanning_forest(
    tiles_df: DataFrame, payloads_df: DataFrame, match_fn: MatchFn
) -> DataFrame:
    """Return an edge from each member of a tile to the first node of its component in that tile."""

    def iter_edges(batches: Batches):
        for _, rows in groupby(iter_tuples(batches), itemgetter(0, 1)):
            _, _, nodes, payloads = zip(*rows)
            if len(nodes) > 1:
                roots = label_components_locally(
                    len(nodes), *_find_spanning_edges(match_fn(payloads))
                )
                for node, root in zip(nodes, roots.tolist()):
                    if node != nodes[root]:
                        yield {"a": node, "b": nodes[root]}

    def iter_edge_batches(batches: Batches) -> Batches:
        edges = iter_edges(batches)
        while rows := list(islice(edges, 2**14)):
            yield pa.RecordBatch.from_pylist(rows)

    joined_df = tiles_df.join(payloads_df, "node").select(
        "group", "tile", "node", "payload"
    )
    partitioned_df = joined_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return map_batches(partitioned_df, iter_edge_batches, "a bigint, b bigint")


def _find_spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that preserve the connectivity of a reflexive, symmetric adjacency matrix.

    A dense matrix yields few edges.
    """
    min_neighbor = adjacency.argmax(axis=1)
    src, dst = np.nonzero(adjacency & (min_neighbor[:, None] < min_neighbor))
    return np.concatenate([np.arange(len(min_neighbor)), src]), np.concatenate(
        [min_neighbor, dst]
    )

"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tracetally.llm.common.tasks import Batches, map_batches
from tracetally.storage import Folder, materialize, materialize_with_count

# A single task can label a graph with this many edges (16 MB) in about a second.
MAX_TASK_EDGES = 2**20


def connected_components(
    edges_df: DataFrame, scratch: Folder, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each ``node`` in ``edges_df (a, b)`` with its component ``label``, a member node id.

    Uses graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node is mapped to the
    first node of its neighborhood in a random order. After a logarithmic number of iterations,
    each materialized under ``scratch``, the edge count is low enough to finish in a single task.
    """
    edges_df, num_edges = materialize_with_count(
        edges_df.select("a", "b"), scratch.new_child("edges")
    )
    mappings = []
    while num_edges > max_task_edges:
        mapping_df = materialize(
            _choose_contraction_targets(edges_df, len(mappings)),
            scratch.new_child("moves"),
        )
        mappings.append(mapping_df)
        edges_df, num_edges = materialize_with_count(
            _contract_edges(edges_df, mapping_df), scratch.new_child("edges")
        )
    labels_df = map_batches(
        edges_df.coalesce(1), _label_partition, "node bigint, label bigint"
    )
    for mapping_df in reversed(mappings):
        target_labels_df = materialize(
            labels_df, scratch.new_child("labels")
        ).withColumnRenamed("node", "target")
        labels_df = mapping_df.join(target_labels_df, "target", "left").select(
            "node", coalesce("label", "target").alias("label")
        )
    return labels_df


def label_components_locally(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its component, given edges ``(src, dst)``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _choose_contraction_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a", "b")
    min_hash = least(*(xxhash64(lit(iteration), endpoint) for endpoint in "ab"))
    target = when(xxhash64(lit(iteration), "a") == min_hash, col("a")).otherwise(
        col("b")
    )
    return endpoints_df.groupBy("node").agg(min_by(target, min_hash).alias("target"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_df = edges_df.join(mapping_df.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return edges_df.select(*endpoints).filter(col("a") != col("b")).distinct()


def _label_partition(batches: Batches) -> Batches:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = label_components_locally(len(nodes), endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})

"""All-pairs shortest path lengths in a directed graph, such as the service map."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, octet_length

from tracetally.storage import (
    Folder,
    create_intermediate_folder,
    materialize,
    materialize_with_count,
)

# Graphs with an edge list up to this size are broadcast to the executors.
MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_EDGE = 16


def shortest_path_lengths(
    edges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``source``, ``target`` and ``hops`` for every reachable pair of distinct nodes.

    The strategy depends on the size of the deduplicated edge list. A small graph is broadcast and
    its source nodes are partitioned across tasks. A larger one is searched with one join per hop.
    """
    folder = create_intermediate_folder(edges.sparkSession, "reachability")
    edges = materialize(edges.filter("source != target").distinct(), folder / "edges")
    edge_bytes = octet_length("source") + octet_length("target") + _BYTES_PER_EDGE
    if (edges.agg(F.sum(edge_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return _bfs_with_broadcast(edges)
    return _bfs_with_joins(edges, folder)


def _bfs_with_broadcast(edges: DataFrame) -> DataFrame:
    sc = edges.sparkSession.sparkContext
    graph = sc.broadcast(
        dict(edges.groupBy("source").agg(collect_list("target")).collect())
    )

    def run_bfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (
            name for batch in batches for name in batch["source"].to_pylist()
        ):
            hops, queue = {source: 0}, [source]
            for node in queue:
                for target in graph.value.get(node, ()):
                    if target not in hops:
                        hops[target] = hops[node] + 1
                        queue.append(target)
            hop_counts = pa.array(hops.values(), pa.int32())
            columns = {
                "source": [source] * len(queue),
                "target": queue,
                "hops": hop_counts,
            }
            yield pa.record_batch(columns).slice(1)

    sources = (
        edges.select("source").repartition(sc.defaultParallelism, "source").distinct()
    )
    return sources.mapInArrow(run_bfs, "source string, target string, hops int")


def _bfs_with_joins(edges: DataFrame, folder: Folder) -> DataFrame:
    """Run breadth-first search from all nodes at once, expanding only the frontier at each hop."""
    next_edges = edges.toDF("via", "target")
    levels = [edges.withColumn("hops", lit(1))]
    while True:
        visited = reduce(DataFrame.union, levels)
        expanded = levels[-1].withColumnRenamed("target", "via").join(next_edges, "via")
        pairs = (
            expanded.select("source", "target").filter("source != target").distinct()
        )
        hops = len(levels) + 1
        unvisited = pairs.join(visited, ["source", "target"], "left_anti").withColumn(
            "hops", lit(hops)
        )
        frontier, frontier_size = materialize_with_count(
            unvisited, folder / f"hops-{hops}"
        )
        if not frontier_size:
            return visited
        levels.append(frontier)

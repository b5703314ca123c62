"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tracetally.llm.common.arrays import (
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tracetally.llm.common.tasks import Batches, map_batches
from tracetally.llm.search.hnsw import HnswGraph
from tracetally.shipping import ship_library
from tracetally.storage import (
    Folder,
    create_intermediate_folder,
    materialize,
    create_empty_df,
    scratch_folder,
)

# Wide enough for over 90% recall, even on a full shard of unstructured vectors.
SEARCH_BEAM = 192
_QUERIES_PER_BATCH = 256
_WAVE_GROWTH = 8
_SHARD_SCHEMA = """shard int, dimensions int, degree int, vectors array<double>,
    neighbours array<int>, copies array<bigint>, vec_ids array<bigint>"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexLayout:
    """Index sharding and build settings.

    A shard holds up to about ``shard_values`` vector components. ``degree`` and ``beam`` are the
    HNSW parameters M and efConstruction.
    """

    shard_values: int = 2**20
    min_shards: int = 6
    degree: int = 16
    beam: int = 64


def build_index(
    vectors: DataFrame, folder: Folder, layout: IndexLayout = IndexLayout()
) -> None:
    """Index the valid rows of ``vectors (vec_id, embedding)`` in a new table, one row per shard.

    Rows are hash-partitioned by id, so frequent vectors do not cause skew. Identical vectors in a
    shard share one node. Rows are dropped if their id or vector is null, or the vector is zero or
    has a null or non-finite component. Rows are deduplicated, and each dimensionality gets
    separate graphs. Other columns are ignored; empty input produces an empty index.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(
        layout.min_shards, _count_blocks(valid_vectors, layout.shard_values)
    )

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        vec_ids, matrix = _to_numpy_arrays(rows.sort_by("vec_id"))
        unique_vectors, first_indices, row_to_node = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(
            mix64(vec_ids[first_indices].view(np.uint64)), kind="stable"
        )
        row_to_node = np.argsort(permutation)[row_to_node.ravel()]
        graph = HnswGraph.build(unique_vectors[permutation], layout.degree, layout.beam)
        scalars = {
            "shard": key[0].as_py(),
            "dimensions": key[1].as_py(),
            "degree": layout.degree,
        }
        arrays = {
            "vectors": unique_vectors[permutation].ravel(),
            "neighbours": graph.flat(),
            "copies": np.bincount(row_to_node),
            "vec_ids": vec_ids[np.argsort(row_to_node, kind="stable")],
        }
        return pa.table(
            {name: pa.array([value], pa.int32()) for name, value in scalars.items()}
            | {
                name: to_list_array(values, [0, len(values)])
                for name, values in arrays.items()
            }
        )

    sharded = valid_vectors.distinct().withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards).cast("int")
    )
    grouped = sharded.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    grouped.applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(folder.path)


def nearest_neighbours(
    index: Folder,
    queries: DataFrame,
    count: int,
    skip_own_id: bool = False,
    beam_width: int = SEARCH_BEAM,
    block_values: int = 2**19,
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each of ``queries (vec_id, embedding)``.

    Every query searches every shard. A task loads one shard at a time and streams the queries
    from shared storage, in blocks of about ``block_values`` components. Shards are searched in
    rounds of increasing size, and emit only candidates that outrank a query's k-th best result
    (k = ``count``) from earlier rounds. This pruning does not affect the results, and keeps the
    rows merged per query logarithmic in the index size.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the
    original vectors summed in order in double precision. Ties go to the smaller ``vec_id``. A
    query only matches vectors of the same dimensionality, and returns all of them if there are
    fewer than ``count``. Queries are validated as in :func:`build_index`; queries with the same
    id share one result list.
    """
    spark = queries.sparkSession
    index_df = spark.read.schema(_SHARD_SCHEMA).parquet(index.path)
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    valid_queries = _filter_valid_vectors(queries)
    num_blocks = max(1, _count_blocks(valid_queries, block_values))
    params = _SearchParams(count, skip_own_id, max(beam_width, 2 * count))

    top_k = create_empty_df(
        spark, "query_id bigint, rank int, vec_id bigint, score double"
    )
    with scratch_folder(spark, "neighbours-so-far") as scratch:
        for shard_range in _iter_shard_rounds(num_shards):
            is_last = shard_range.stop == num_shards
            target = (
                create_intermediate_folder(spark, "neighbours")
                if is_last
                else scratch.new_child("best")
            )
            with scratch_folder(spark, "query-blocks") as query_folder:
                _write_query_blocks(
                    valid_queries,
                    top_k.filter(col("rank") == count),
                    num_blocks,
                    query_folder,
                )
                candidates = _search(
                    index_df, shard_range, query_folder, num_blocks, params
                )
                top_k = materialize(
                    _ranked(top_k.drop("rank").union(candidates), count), target
                )
    return top_k


@dataclass(frozen=True)
class _SearchParams:
    count: int
    skip_own_id: bool
    beam: int


def _iter_shard_rounds(shards: int) -> Iterator[range]:
    """Yield geometrically growing shard ranges, one per search round.

    Shards are random samples, so a round emits about ``count * _WAVE_GROWTH`` rows per query.
    """
    start = 0
    while start < shards:
        shard_range = range(start, min(shards, _WAVE_GROWTH * max(start, 1)))
        yield shard_range
        start = shard_range.stop


def _write_query_blocks(
    queries: DataFrame, kth_results: DataFrame, blocks: int, folder: Folder
) -> None:
    """Write one file per block, with each query's current cutoff (``last_score``, ``last_id``)."""
    cutoffs = kth_results.select("query_id", "score", "vec_id").toDF(
        "vec_id", "last_score", "last_id"
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left").distinct()
    with_cutoffs.repartition(blocks, "vec_id", "embedding").write.parquet(folder.path)


def _search(
    stored: DataFrame, wave: range, asked: Folder, blocks: int, wanted: _SearchParams
) -> DataFrame:
    """Search one round of shards, using several tasks per shard if cores outnumber shards."""
    uri = asked.uri()
    tasks_per_shard = min(
        blocks,
        math.ceil(stored.sparkSession.sparkContext.defaultParallelism / len(wave)),
    )
    graphs = stored.filter(col("shard").between(wave[0], wave[-1]))
    graphs = graphs.withColumn(
        "lane", explode(sequence(lit(0), lit(tasks_per_shard - 1)))
    )
    if tasks_per_shard > 1:
        graphs = graphs.repartitionById(
            len(wave) * tasks_per_shard, col("shard") * tasks_per_shard + col("lane")
        )

    def search_partition(batches: Batches) -> Batches:
        files = sorted(ds.dataset(uri).get_fragments(), key=attrgetter("path"))
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            searcher = _ShardSearcher(shard, wanted)
            same_dimensions = ds.field("dimensions") == shard["dimensions"][0]
            for file in files[shard["lane"][0].as_py() :: tasks_per_shard]:
                block = file.to_table(filter=same_dimensions, use_threads=False)
                yield from map(
                    searcher.best, filter(len, block.to_batches(_QUERIES_PER_BATCH))
                )

    return map_batches(
        graphs, search_partition, "query_id bigint, vec_id bigint, score double"
    )


def _ranked(candidates: DataFrame, count: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(score_window))
    return ranked.filter(col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


class _ShardSearcher:
    """Searches one index shard and reranks the candidates by exact inner product."""

    def __init__(self, shard: pa.RecordBatch, wanted: _SearchParams):
        vectors, neighbours, id_counts, self._vec_ids = (
            shard[name].flatten().to_numpy()
            for name in ("vectors", "neighbours", "copies", "vec_ids")
        )
        self._vectors = vectors.reshape(len(id_counts), -1)
        self._graph = HnswGraph.from_flat(
            self._vectors, neighbours, shard["degree"][0].as_py()
        )
        self._first_copy = lengths_to_offsets(id_counts)
        # A node's ids are sorted and tie on score, so only the first count + 1 can reach the top k.
        self._useful_copies = np.minimum(id_counts, wanted.count + 1)
        self._wanted = wanted

    def best(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top results in this shard that outrank its current cutoff."""
        query_ids, queries = _to_numpy_arrays(pa.table(block))
        candidates = self._graph.search(queries, self._wanted.beam)
        rows = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        scores = np.zeros(len(nodes))
        for query_component, vector_component in zip(queries.T, self._vectors.T):
            scores += query_component[rows] * vector_component[nodes]

        id_counts = self._useful_copies[nodes]
        vec_ids = self._vec_ids[concat_ranges(self._first_copy[nodes], id_counts)]
        rows = np.repeat(rows, id_counts)
        scores = np.repeat(scores, id_counts)
        # A query with fewer than k results so far has a NaN cutoff, which prunes nothing.
        cutoff_scores = block["last_score"].to_numpy(zero_copy_only=False)[rows]
        cutoff_ids = block["last_id"].fill_null(0).to_numpy()[rows]
        pruned = (scores < cutoff_scores) | (
            (scores == cutoff_scores) & (vec_ids >= cutoff_ids)
        )
        if self._wanted.skip_own_id:
            pruned |= vec_ids == query_ids[rows]
        rows = rows[~pruned]
        vec_ids = vec_ids[~pruned]
        scores = scores[~pruned]
        order = np.lexsort((vec_ids, -scores, rows))
        order = order[concat_ranges(0, np.bincount(rows)) < self._wanted.count]
        return pa.record_batch(
            [query_ids[rows[order]], vec_ids[order], scores[order]], _RESULT_SCHEMA
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.withColumn("dimensions", size("embedding"))


def _count_blocks(usable: DataFrame, block_values: int) -> int:
    # Count at least 64 components per vector, since shorter ones cost as much to link and search.
    num_components = usable.agg(F.sum(greatest("dimensions", lit(64)))).first()[0]
    return math.ceil((num_components or 0) / block_values)


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, _ = flatten_list_array(rows["embedding"].combine_chunks())
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1)

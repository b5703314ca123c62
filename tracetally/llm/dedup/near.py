"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    substring,
    to_json,
    xxhash64,
)

from tracetally.llm.common.arrays import to_binary_array
from tracetally.llm.common.documents import (
    extract_doc_id,
    document_key,
    materialize_for_join,
    to_keyed_rows,
)
from tracetally.llm.common.tasks import Batches, rebatch_by_bytes, map_batches
from tracetally.llm.common.words import split_words
from tracetally.llm.dedup.bag_minhash import (
    Bags,
    pairwise_intersection_sizes,
    build_shingle_bags,
    compute_signatures,
)
from tracetally.llm.dedup.linking import connect_within_groups
from tracetally.llm.dedup.prefix_filter import split_large_groups
from tracetally.storage import (
    Folder,
    create_intermediate_folder,
    materialize,
    scratch_folder,
)

# Candidate signature pairs may fall at most this many standard deviations below the threshold.
_TOLERANCE = 5
_COMPARISON_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is about four in a million for a pair exactly at the
    threshold, and below one in a hundred million at 0.85. Block sizes do not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_documents: int = 1024
    block_shingles: int = 2**19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and all sizes at least 1"
            )

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    def bags(self, texts: pa.Array) -> Bags:
        """Build shingle bags from lowercased texts split on ASCII whitespace."""
        return build_shingle_bags(split_words(pc.utf8_lower(texts)), self.shingle_words)

    def plausible(self, packed_signatures: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of candidate pairs: signatures that match in enough slots."""
        num_signatures = len(packed_signatures)
        by_slot = (
            np.frombuffer(b"".join(packed_signatures), "<u2")
            .reshape(num_signatures, -1)
            .T.copy()
        )
        match_counts = np.zeros(
            (num_signatures, num_signatures), np.min_scalar_type(self.slots)
        )
        batch_size = max(1, _COMPARISON_BATCH_SIZE // by_slot.size)
        for start in range(0, num_signatures, batch_size):
            rows = slice(start, start + batch_size)
            is_match = by_slot[:, rows, None] == by_slot[:, None, start:]
            match_counts[rows, start:] = is_match.view(np.uint8).sum(
                axis=0, dtype=match_counts.dtype
            )
        expected = self.threshold * self.slots
        min_matches = int(
            expected - _TOLERANCE * math.sqrt(expected * (1 - self.threshold))
        )
        return np.maximum(match_counts, match_counts.T) >= min_matches

    def verified(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return a boolean matrix of text pairs whose exact similarity meets the threshold."""
        intersections = pairwise_intersection_sizes(
            self.bags(pa.array(texts, pa.large_string()))
        )
        sizes = intersections.diagonal()
        return (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )


def cluster_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` per row of ``docs_df (doc_id, text)``.

    Two texts match if the weighted Jaccard similarity of their shingle bags is at or above the
    threshold. Clusters are the connected components of these matches, identified by their smallest
    ``doc_id``. Identical bags are merged first. The rest are bucketed by LSH bands of their
    BagMinHash signatures, grouped into candidate clusters, and verified exactly. Buckets or
    candidate clusters inflated by dissimilar texts that share a passage are split by prefix
    filtering on their rarest shingles, which preserves all matches.

    A text shorter than a shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Texts are not truncated. Duplicate rows are all returned and counted.
    ``class_id`` is null if all ids in a cluster are null, and clusters whose first rows share an
    id get the same ``class_id``. Other columns are ignored, and empty input produces empty output.
    """
    clusters_df = _assign_clusters(docs_df, config)
    return clusters_df.select(
        extract_doc_id("key").alias("doc_id"),
        extract_doc_id("first").alias("class_id"),
        "class_size",
    )


def remove_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    duplicates_df = _assign_clusters(docs_df, config).filter(col("class_size") > 1)
    duplicate_keys_df = duplicates_df.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys_df = duplicate_keys_df.filter(
        ~col("stays") | (col("count") > 1)
    ).select("key", "stays")
    duplicate_keys_df = materialize_for_join(
        duplicate_keys_df,
        create_intermediate_folder(docs_df.sparkSession, "near-duplicates"),
    )
    deduped_df = to_keyed_rows(docs_df).join(duplicate_keys_df, "key", "left_anti")
    tied_keys_df = duplicate_keys_df.filter("stays")
    if not tied_keys_df.isEmpty():
        tied_rows_df = to_keyed_rows(docs_df).join(tied_keys_df, "key", "left_semi")
        deduped_df = deduped_df.union(
            tied_rows_df.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return deduped_df.select("row.*")


def _assign_clusters(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its cluster's smallest key as ``first``, and ``class_size``."""
    spark = docs_df.sparkSession
    texts_df = docs_df.select(document_key().alias("key"), col("text").cast("string"))
    with scratch_folder(spark, "minhash") as scratch:
        sketches_df = materialize(
            _compute_sketches(texts_df, config), scratch / "sketches"
        )
        nodes_df = sketches_df.groupBy("node").agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("signature").alias("signature"),
        )
        nodes_df = materialize(nodes_df, scratch / "nodes")
        candidates_df = _find_candidate_clusters(texts_df, nodes_df, config, scratch)
        labels_df = _verify_candidate_clusters(
            texts_df, nodes_df.join(candidates_df, "node"), config, scratch
        )

        labeled_df = (
            nodes_df.join(labels_df, "node", "left")
            .filter((col("copies") > 1) | col("label").isNotNull())
            .select("node", "key", "copies", coalesce("label", "node").alias("label"))
        )
        labeled_df = materialize(labeled_df, scratch / "shared")
        cluster_stats_df = labeled_df.groupBy("label").agg(
            F.min("key").alias("first"), F.sum("copies").alias("class_size")
        )
        node_clusters_df = labeled_df.drop("key").join(
            materialize_for_join(cluster_stats_df, scratch / "totals"), "label"
        )
        clusters_df = sketches_df.join(
            materialize_for_join(node_clusters_df, scratch / "classes"), "node", "left"
        ).select(
            "key",
            coalesce("first", "key").alias("first"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )
        return materialize(
            clusters_df, create_intermediate_folder(spark, "duplicate-classes")
        )


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, bag fingerprint ``node``, ``shingles`` count and ``signature``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            bags = config.bags(batch["text"])
            signatures = compute_signatures(bags, config.slots)
            packed = to_binary_array(
                signatures, np.arange(len(signatures) + 1) * signatures[0].nbytes
            )
            columns = [
                batch["key"],
                bags.fingerprints(),
                bags.sizes(),
                packed.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "node", "shingles", "signature"])

    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, node bigint, shingles bigint, signature binary"
    return map_batches(texts_df, sketch_batches, schema)


def _find_candidate_clusters(
    texts_df: DataFrame, nodes_df: DataFrame, config: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Cluster bags that share an LSH bucket and whose full signatures match in enough slots."""
    band_bytes = 2 * config.band_slots
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    members_df = nodes_df.select(
        explode(array(*buckets)).alias("group"), "node", lit(1).alias("cost")
    )
    payloads_df = nodes_df.select("node", col("signature").alias("payload"))

    def regroup(oversized_df: DataFrame) -> DataFrame:
        member_texts_df = _join_texts(
            nodes_df.join(oversized_df, "node", "left_semi"), texts_df, scratch
        )
        return _split_candidate_groups(oversized_df, member_texts_df, config, scratch)

    return connect_within_groups(
        members_df,
        payloads_df,
        config.plausible,
        config.block_documents,
        scratch,
        regroup,
    )


def _verify_candidate_clusters(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    config: SimilarityConfig,
    scratch: Folder,
) -> DataFrame:
    """Split the clusters in ``candidates_df (node, key, shingles, label)`` by exact similarity."""
    min_cost = max(1, config.block_shingles // config.block_documents)
    cost = greatest("shingles", lit(min_cost))
    members_df = candidates_df.select(
        col("label").alias("group"), "node", "key", cost.alias("cost")
    )
    members_df = materialize(members_df, scratch / "relatives")
    payloads_df = materialize(
        _join_texts(members_df, texts_df, scratch), scratch / "texts"
    )
    members_df = members_df.drop("key")

    def regroup(oversized_df: DataFrame) -> DataFrame:
        return _split_candidate_groups(
            oversized_df,
            payloads_df.join(oversized_df, "node", "left_semi"),
            config,
            scratch,
        )

    return connect_within_groups(
        members_df,
        payloads_df,
        config.verified,
        config.block_shingles,
        scratch,
        regroup,
    )


def _join_texts(nodes_df: DataFrame, texts_df: DataFrame, scratch: Folder) -> DataFrame:
    """Return each node in ``nodes_df (node, key)`` with its text as ``payload``."""
    node_keys_df = materialize_for_join(
        nodes_df.select("key", "node"), scratch.new_child("wanted")
    )
    return (
        texts_df.join(node_keys_df, "key")
        .groupBy("node")
        .agg(first("text").alias("payload"))
    )


def _split_candidate_groups(
    oversized_df: DataFrame,
    payloads_df: DataFrame,
    config: SimilarityConfig,
    scratch: Folder,
) -> DataFrame:
    """Split ``oversized_df (group, node)`` using the texts in ``payloads_df (node, payload)``."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            bags = config.bags(batch["text"])
            nodes, sizes = np.repeat(
                [batch["node"].to_numpy(), bags.sizes()], bags.sizes(), axis=1
            )
            items = bags.items().view(np.int64)
            yield pa.record_batch({"node": nodes, "size": sizes, "item": items})

    texts_df = payloads_df.withColumnRenamed("payload", "text")
    shingles_df = map_batches(
        texts_df, explode_shingles, "node bigint, size bigint, item bigint"
    )
    return split_large_groups(
        oversized_df, shingles_df, config.threshold, config.block_documents, scratch
    )

"""Prefix filtering to split large groups of overlapping texts without losing a similar pair.

If two texts reach a similarity threshold ``t``, their rarest shared shingle is in the *prefix* of
both: the rarest ``1 - t`` of their shingles (Chaudhuri, Ganti and Kaushik, 2006). If that shingle
is rare, the pair ends up in a small group. If it is common, all their shared shingles are common
and both texts are mostly boilerplate. Only such texts stay in their original group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tracetally.llm.common.documents import materialize_for_join
from tracetally.storage import Folder, materialize


def split_large_groups(
    members: DataFrame,
    shingles: DataFrame,
    threshold: float,
    max_doc_freq: int,
    scratch: Folder,
) -> DataFrame:
    """Regroup ``members (group, node)`` so that similar members of a group still share a group.

    ``shingles (node, size, item)`` has a row for each of the ``size`` distinct items of every
    member. An item is common if it occurs in more than ``max_doc_freq`` members. Returns ``group``,
    ``node`` and ``anchor``, excluding members that cannot be similar to any other.
    """
    shingles = materialize(shingles, scratch.new_child("shingles"))
    doc_freqs = shingles.groupBy("item").agg(count("*").alias("holders"))
    # Materialize both sides so that Spark can split a skewed join key across tasks.
    doc_freqs = materialize_for_join(
        doc_freqs.filter(col("holders") > 1), scratch.new_child("holders")
    )
    profiles = _build_prefix_profiles(
        shingles.join(doc_freqs, "item"), threshold, max_doc_freq
    )
    profiles = materialize(profiles, scratch.new_child("profiles"))
    return _group_by_rare_item(profiles).union(
        _group_by_common_items(members, profiles, threshold, scratch)
    )


def _build_prefix_profiles(
    shared_shingles: DataFrame, threshold: float, max_doc_freq: int
) -> DataFrame:
    """Return each node's ``size``, ``common`` item count, and the rare items in its ``prefix``.

    Items unique to a node count towards its prefix length but are not listed.
    """
    is_rare = col("holders") <= max_doc_freq
    nodes = shared_shingles.groupBy("node", "size").agg(
        count_if(~is_rare).alias("common"),
        sort_array(collect_list(when(is_rare, struct("holders", "item")))).alias(
            "rare"
        ),
    )
    prefix_length = col("common") + F.size("rare") - floor(col("size") * threshold) + 1
    prefix = F.slice("rare.item", 1, prefix_length.cast("int"))
    return nodes.filter(prefix_length > 0).select(
        "node", "size", "common", prefix.alias("prefix")
    )


def _group_by_rare_item(profiles: DataFrame) -> DataFrame:
    """Create one group per prefix item. Items with the same set of nodes share a single group."""
    prefix_items = profiles.select("node", explode("prefix").alias("item"))
    group = xxhash64(bit_xor("node").over(Window.partitionBy("item")))
    return prefix_items.select(
        group.alias("group"), "node", lit(False).alias("anchor")
    ).distinct()


def _group_by_common_items(
    members: DataFrame, profiles: DataFrame, threshold: float, scratch: Folder
) -> DataFrame:
    """Return the members that could match another in their group on common items alone.

    The member with the fewest other items is the best possible match, so it is the ``anchor``.
    """
    size, common = col("size"), col("common")
    candidates = members.join(
        profiles.drop("prefix").filter(common / size >= threshold), "node"
    )
    candidates = materialize(candidates, scratch.new_child("boilerplate"))
    anchors = candidates.groupBy("group").agg(
        F.min(struct((size - common).alias("own"), "node")).alias("plainest")
    )
    with_anchor = candidates.join(
        materialize_for_join(anchors, scratch.new_child("plainest")), "group"
    )
    return with_anchor.filter(
        common / (size + col("plainest.own")) >= threshold
    ).select("group", "node", (col("node") == col("plainest.node")).alias("anchor"))

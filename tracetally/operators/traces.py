"""Span hierarchy operations for traces of any size.

Most traces have only a few spans, but a single batch job's trace can make up a third of a table.
:func:`apply_per_trace` transforms both kinds, each with the appropriate :class:`SpanHierarchy`:

* Regular traces are shuffled once, by trace ID. Deduplication, parent lookup, root traversal and
  grouping by trace then run within each partition, with no further shuffle. Larger tables get
  more partitions rather than larger ones.
* Large traces stay distributed and are processed with salted joins and range-partitioned scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tracetally.operators import trace_batches
from tracetally.operators.ordered import with_preceding_max
from tracetally.operators.skew import (
    SkewedGroups,
    broadcast_if_small,
    get_max_group_rows,
)
from tracetally.operators.spans import deduplicate_spans, labelled
from tracetally.storage import (
    create_intermediate_folder,
    materialize,
    materialize_with_count,
)

cloudpickle.register_pickle_by_value(trace_batches)

_SPAN_KEYS = ["trace_id", "span_id"]
_SIBLING_KEYS = ["trace_id", "parent_span_id"]


class SpanHierarchy(Protocol):
    """Hierarchy operations on deduplicated spans. Parents are resolved only within the input."""

    def with_parent(self, spans: DataFrame, *columns: str) -> DataFrame:
        """Add ``parent``: a struct of the parent's ``columns``, or null if there is no parent."""

    def with_top(self, spans: DataFrame, *columns: str) -> DataFrame:
        """Traverse parent links to the root, with no depth limit, and add three columns.

        ``top`` is a struct of the root's ``columns`` and ``depth`` is the distance to the root.
        Both are null if the traversal hits a cycle. ``is_leaf`` marks spans with no children.
        """

    def with_sibling_end(self, spans: DataFrame) -> DataFrame:
        """Add ``sibling_end_ns``: the latest end time among preceding siblings in start order."""


def split_traces_by_size(spans: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split normalized spans into regular traces (partitioned by trace) and large ones (or None)."""
    normalized = labelled(spans).filter(col("trace_id").isNotNull())
    skewed = SkewedGroups(normalized, ["trace_id"])
    return skewed.dealt_outside(normalized), (
        skewed.inside(normalized) if skewed else None
    )


def apply_per_trace(
    spans: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame, SpanHierarchy], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to normalized, deduplicated spans and union the results.

    ``transform`` receives complete traces with their IDs, ``parent_span_id`` and ``columns``. It
    may be called twice (regular and large traces), so it must not combine rows across traces.
    """
    regular_traces, large_traces = split_traces_by_size(spans)
    selected_cols = ["parent_span_id", *columns]
    result = transform(
        deduplicate_spans(regular_traces, *selected_cols), _LocalSpanHierarchy()
    )
    if large_traces is not None:
        folder = create_intermediate_folder(spans.sparkSession, "traces")
        deduplicated = materialize(
            deduplicate_spans(large_traces, *selected_cols), folder
        )
        result = result.unionByName(
            transform(deduplicated, _DistributedSpanHierarchy())
        )
    return result


class _LocalSpanHierarchy:
    """Shuffle-free :class:`SpanHierarchy` for spans already partitioned by trace."""

    def with_parent(self, spans: DataFrame, *columns: str) -> DataFrame:
        # A self-join would reshuffle on two keys. Instead, emit each span twice, keyed by its own
        # ID and by its parent's, and use a window to propagate the parent's columns to its children.
        is_parent_row = col("_offer")
        exploded = spans.withColumn("_offer", explode(lit([True, False]))).select(
            "trace_id",
            when(is_parent_row, col("span_id"))
            .otherwise(col("parent_span_id"))
            .alias("_id"),
            when(is_parent_row, struct(*columns)).alias("parent"),
            when(~is_parent_row, struct(*spans.drop(*_SIBLING_KEYS).columns)).alias(
                "_child"
            ),
        )
        window = Window.partitionBy("trace_id", "_id")
        return (
            exploded.withColumn(
                "parent", first("parent", ignorenulls=True).over(window)
            )
            .filter(col("_child").isNotNull())
            .select(
                "trace_id", col("_id").alias("parent_span_id"), "_child.*", "parent"
            )
        )

    def with_top(self, spans: DataFrame, *columns: str) -> DataFrame:
        schema = (
            StructType(list(spans.schema.fields))
            .add("is_leaf", BooleanType())
            .add("depth", IntegerType())
            .add("top", spans.select(*columns).schema)
        )
        find_roots = partial(trace_batches.climb_batches, columns=columns)
        return spans.sortWithinPartitions("trace_id").mapInArrow(
            find_roots, schema.toNullable()
        )

    def with_sibling_end(self, spans: DataFrame) -> DataFrame:
        sibling_window = Window.partitionBy(*_SIBLING_KEYS).orderBy(
            "start_ns", "span_id"
        )
        preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
        return spans.withColumn(
            "sibling_end_ns", F.max("end_ns").over(preceding_window)
        )


class _DistributedSpanHierarchy:
    """:class:`SpanHierarchy` that never needs a whole trace or sibling group to fit in one task."""

    def with_parent(self, spans: DataFrame, *columns: str) -> DataFrame:
        parents = spans.select(*_SPAN_KEYS, struct(*columns).alias("parent"))
        return self._look_up(spans, "parent_span_id", parents)

    def with_top(self, spans: DataFrame, *columns: str) -> DataFrame:
        """Traverse only non-leaf spans, then derive each leaf's root and depth from its parent."""
        spark = spans.sparkSession
        has_children = ~col("is_leaf")
        parent_ids = spans.select(*_SIBLING_KEYS).toDF(*_SPAN_KEYS).distinct()
        flagged = spans.join(
            parent_ids.withColumn("is_leaf", lit(False)), _SPAN_KEYS, "left"
        )
        flagged = flagged.fillna({"is_leaf": True})
        folder = create_intermediate_folder(spark, "spans")
        flagged, parent_count = materialize_with_count(flagged, folder, has_children)
        parents = flagged.filter(has_children).drop("is_leaf")
        if parent_count <= get_max_group_rows(spark):
            resolved = _LocalSpanHierarchy().with_top(
                parents.repartition("trace_id"), *columns
            )
        else:
            resolved = self._walk(parents, columns)
        parent_lookup = resolved.select(
            *_SPAN_KEYS, struct("depth", "top").alias("_above")
        )

        is_root = col("_above").isNull()
        return self._look_up(flagged, "parent_span_id", parent_lookup).select(
            *flagged.columns,
            when(is_root, 0)
            .otherwise(col("_above.depth") + 1)
            .cast("int")
            .alias("depth"),
            when(is_root, struct(*columns)).otherwise(col("_above.top")).alias("top"),
        )

    def with_sibling_end(self, spans: DataFrame) -> DataFrame:
        """Range-partition only skewed sibling groups, as most fit in a task even in large traces."""
        skewed = SkewedGroups(spans, _SIBLING_KEYS)
        result = _LocalSpanHierarchy().with_sibling_end(skewed.outside(spans))
        return (
            result.unionByName(self._scan_families(skewed.inside(spans)))
            if skewed
            else result
        )

    def _scan_families(self, spans: DataFrame) -> DataFrame:
        """Compute ``sibling_end_ns`` from a global running maximum of (sibling group, end time).

        This works because rows are ordered by sibling group first.
        """
        keyed = spans.withColumn("_family", coalesce("parent_span_id", lit("")))
        keys = ["trace_id", "_family"]
        is_same_group = struct("earlier.trace_id", "earlier._family") == struct(*keys)
        return (
            with_preceding_max(keyed, [*keys, "start_ns", "span_id"], [*keys, "end_ns"])
            .withColumn("sibling_end_ns", when(is_same_group, col("earlier.end_ns")))
            .drop("earlier", "_family")
        )

    def _walk(self, spans: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Compute each span's ``depth`` and ``top`` using pointer doubling.

        Each span tracks its highest known ancestor and that ancestor's parent, ``next``. Each pass
        merges in the state of ``next``, so depth d takes about log2(d) passes. A pass resolves the
        highest pending span on every acyclic path, so if it resolves none, all remaining spans
        lead to cycles.
        """
        folder = create_intermediate_folder(spans.sparkSession, "walk")
        has_next = col("next").isNotNull()
        state = spans.select(
            *_SPAN_KEYS,
            lit(0).cast("long").alias("depth"),
            struct(*columns).alias("top"),
            col("parent_span_id").alias("next"),
        )
        resolved = []
        pending_count = state.filter(has_next).count()
        previous_count = None
        while pending_count not in (0, previous_count):
            if pending_count <= get_max_group_rows(spans.sparkSession):
                resolved.append(state.filter(~has_next))
                state = materialize(
                    self._skip_ahead(state.filter(has_next)), folder / "skipped"
                )
            next_state = self._jump(
                state.filter(has_next), pending_count, [state, *resolved]
            )
            resolved.append(state.filter(~has_next))
            previous_count = pending_count
            state, pending_count = materialize_with_count(
                next_state, folder.new_child("pass"), has_next
            )
        null_if_cyclic = {name: when(~has_next, col(name)) for name in ("depth", "top")}
        return reduce(DataFrame.union, resolved, state.withColumns(null_if_cyclic))

    def _skip_ahead(self, pending: DataFrame) -> DataFrame:
        """Compress paths locally once the pending spans fit in a task, leaving one final pass.

        All pending spans have completed the same passes, so each link covers ``steps`` + 1 hops.
        """
        links = pending.toDF(
            *_SPAN_KEYS, "steps", "found", "parent_span_id"
        ).repartition("trace_id")
        traversed = _LocalSpanHierarchy().with_top(links, "found", "parent_span_id")
        depth = col("depth") * (col("steps") + 1) + col("steps")
        compressed = traversed.select(
            *_SPAN_KEYS, depth, "top.found", "top.parent_span_id"
        )
        return compressed.toDF(*pending.columns)

    def _jump(
        self, pending: DataFrame, max_rows: int, states: Sequence[DataFrame]
    ) -> DataFrame:
        """Run one pointer-doubling pass over at most ``max_rows`` pending spans.

        A span is resolved if its ``next`` span is missing.
        """
        ancestors = reduce(DataFrame.union, states)
        next_keys = pending.select(
            xxhash64("trace_id", "next").alias("_key")
        ).distinct()
        join_condition = xxhash64(*_SPAN_KEYS) == col("_key")
        ancestors = ancestors.join(
            broadcast_if_small(next_keys, max_rows), join_condition, "semi"
        )
        ancestors = ancestors.select(
            *_SPAN_KEYS, struct("depth", "top", "next").alias("_ahead")
        )
        return self._look_up(pending, "next", ancestors).select(
            *_SPAN_KEYS,
            (col("depth") + zeroifnull(col("_ahead.depth") + 1)).alias("depth"),
            coalesce("_ahead.top", "top").alias("top"),
            "_ahead.next",
        )

    def _look_up(self, rows: DataFrame, join_key: str, spans: DataFrame) -> DataFrame:
        """Left-join each row to the span in the same trace that ``join_key`` references."""
        skewed = SkewedGroups(rows, ["trace_id", join_key])
        return skewed.look_up(
            rows, spans.withColumnRenamed("span_id", join_key), "span_id"
        )

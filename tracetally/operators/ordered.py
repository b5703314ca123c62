"""Running aggregates over ordered data that is too large for a single task.

Rows are range-partitioned into slices of roughly equal size. A window function runs within each
slice, and its result is combined with a single prefix aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, greatest, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from tracetally.functions.constants import nested_literal

ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 20


class RangeSlices:
    """Range boundaries on ``order`` that partition ``rows`` into slices of similar size.

    Boundaries come from a bounded random sample, so they adapt to bursts and hot keys. They only
    affect how work is distributed, not the results. The order columns must be non-null integers
    or strings.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        keys = rows.select(*order)
        row_count = keys.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_slices = min(max(row_count // ROWS_PER_SLICE, 16 * parallelism), MAX_SLICES)
        fraction = min(num_slices * _SAMPLES_PER_SLICE / max(row_count, 1), 1.0)
        samples = sorted(keys.sample(fraction, seed=0).collect())
        self._cuts = samples[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        self._schema = keys.schema

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``slice``: the number of boundaries less than or equal to the row's sort key.

        The binary search is a single ``aggregate`` expression, so the boundary array appears in
        the query plan only once, regardless of its size.
        """
        boundaries = _rows_to_literal(self._cuts, self._schema)
        key = struct(*self._schema.names)
        strides = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def advance_index(index: Column, stride: Column) -> Column:
            should_advance = get(boundaries, index + stride - 1) <= key
            return when(should_advance, index + stride).otherwise(index)

        slice_index = aggregate(
            nested_literal(strides, "array<int>"), lit(0), advance_index
        )
        return rows.withColumn("slice", slice_index)


def with_preceding_max(
    rows: DataFrame, order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``earlier``: the maximum ``struct(value_cols)`` over preceding rows, or null if none.

    Rows whose first value column is null do not contribute. ``rows`` is scanned several times, so
    it should be cheap to read. Rows that tie on ``order`` share a slice and are ordered
    arbitrarily, so ties should be rare.
    """
    sliced = RangeSlices(rows, order).numbered(rows)
    value = when(col(value_cols[0]).isNotNull(), struct(*value_cols))
    max_by_slice = dict(sliced.groupBy("slice").agg(F.max(value)).collect())
    prefix_maxima = accumulate(
        (max_by_slice.get(index) for index in range(-1, max(max_by_slice, default=0))),
        lambda *pair: max(filter(None, pair), default=None),
    )
    window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = get(
        _rows_to_literal(prefix_maxima, rows.select(*value_cols).schema), "slice"
    )
    preceding_max = greatest(F.max(value).over(window), prefix_max)
    return sliced.withColumn("earlier", preceding_max).drop("slice")


def _rows_to_literal(rows: Iterable[Row | None], schema: StructType) -> Column:
    return nested_literal([row and row.asDict() for row in rows], ArrayType(schema))

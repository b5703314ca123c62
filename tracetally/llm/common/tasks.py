"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tracetally.llm.common.arrays import lengths_to_offsets, spans
from tracetally.session import SMALL_ARROW_BATCH_SETTINGS
from tracetally.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

# Sized so that the intermediate arrays for one chunk of text roughly fit in the CPU cache.
CHUNK_BYTES = 2**20
_SUM_BLOCK_VALUES = 2**14


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and use small Arrow batches unless a size is already set.

    Spark's default is 64 MB, and the JVM and Python each hold several off-heap copies of a batch.
    """
    ship_library(spark)
    for key, value in SMALL_ARROW_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this library."""
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of at most ``limit`` bytes. A longer text gets its own slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, stop) for start, stop in spans(lengths_to_offsets(lengths), limit)
    )


def rebatch_by_bytes(
    batches: Batches, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Merge and split batches by the size of their ``text`` column. See :func:`slice_by_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes > limit:
            combined = pa.concat_batches(buffer) if len(buffer) > 1 else batch
            chunks = [
                combined[span] for span in slice_by_bytes(combined["text"], limit)
            ]
            buffer = [chunks.pop()] if len(chunks) > 1 else []
            buffered_bytes = sum(chunk["text"].nbytes for chunk in buffer)
            yield from chunks
    if buffer:
        yield pa.concat_batches(buffer)


def iter_tuples(batches: Batches, at_once: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, converting ``at_once`` rows at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the fixed-``shape`` arrays ``func`` computes per partition.

    The arrays are split into blocks, shuffled and summed incrementally, so the driver collects a
    single array regardless of the number of partitions.
    """

    def compute_blocks(batches: Batches) -> Batches:
        values = func(batches).astype(np.float64).ravel()
        for start in range(0, len(values), _SUM_BLOCK_VALUES):
            block = values[start : start + _SUM_BLOCK_VALUES]
            if block.any():
                yield pa.record_batch({"start": [start], "values": [block.tobytes()]})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sum = 0.0
        for start, values in iter_tuples(batches, at_once=16):
            block_sum = block_sum + np.frombuffer(values)
        yield pa.record_batch({"start": [start], "values": [block_sum.tobytes()]})

    schema = "start bigint, values binary"
    sums_df = (
        map_batches(df, compute_blocks, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    total = np.zeros(shape)
    for start, values in sums_df.collect():
        total.ravel()[start : start + _SUM_BLOCK_VALUES] = np.frombuffer(values)
    return total

"""Vectorized ancestor traversal over Arrow batches, for traces that fit in a single task.

This module has no other tracetally imports and is pickled by value for the workers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def climb_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add ``is_leaf``, ``depth`` and ``top``. Spans must be deduplicated and sorted by trace."""
    for spans in _rebatch_by_trace(batches):
        parent_indices = _find_parent_indices(spans)
        root_indices, depths = _find_roots_and_depths(parent_indices)
        has_cycle = parent_indices[root_indices] >= 0
        is_leaf = np.ones(len(parent_indices), dtype=bool)
        is_leaf[parent_indices[parent_indices >= 0]] = False
        roots = (
            spans.select(list(columns))
            .to_struct_array()
            .take(pa.array(root_indices, mask=has_cycle))
        )
        yield (
            spans.append_column("is_leaf", pa.array(is_leaf))
            .append_column("depth", pa.array(depths.astype(np.int32), mask=has_cycle))
            .append_column("top", roots)
        )


def _rebatch_by_trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that no trace crosses a batch boundary."""
    buffer = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_trace_start = pc.index(batch["trace_id"], batch["trace_id"][-1]).as_py()
        if last_trace_start:
            yield pa.concat_batches([*buffer, batch.slice(0, last_trace_start)])
            buffer = []
        elif buffer and buffer[-1]["trace_id"][-1] != batch["trace_id"][0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch.slice(last_trace_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _find_parent_indices(spans: pa.RecordBatch) -> np.ndarray:
    """Return the row index of each span's parent, or -1 if it has no parent in its trace."""
    trace_codes = spans["trace_id"].dictionary_encode().indices.cast(pa.int64())
    encoded_ids = spans["span_id"].dictionary_encode()
    trace_offsets = pc.multiply(trace_codes, len(encoded_ids.dictionary))
    span_keys = pc.add(trace_offsets, encoded_ids.indices)
    parent_keys = pc.add(
        trace_offsets, pc.index_in(spans["parent_span_id"], encoded_ids.dictionary)
    )
    return pc.index_in(parent_keys, span_keys).fill_null(-1).to_numpy()


def _find_roots_and_depths(parent_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's root index and depth using pointer doubling."""
    ancestors = np.where(
        parent_indices < 0, np.arange(len(parent_indices)), parent_indices
    )
    depths = (parent_indices >= 0).astype(np.int64)
    for _ in range(len(parent_indices).bit_length()):
        ancestor_depths = depths[ancestors]
        if not ancestor_depths.any():
            break
        depths = depths + ancestor_depths
        ancestors = ancestors[ancestors]
    return ancestors, depths

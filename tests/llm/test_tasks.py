"""Tests for rebatching a task's Arrow record batches by byte size."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tracetally.llm.common.tasks import rebatch_by_bytes


def batch(texts: list[str | None]) -> pa.RecordBatch:
    return pa.record_batch({"text": pa.array(texts, pa.string())})


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text("ab", max_size=60), max_size=5)))
def test_rebatch_preserves_rows_in_order_and_exceeds_limit_only_for_single_row(
    input_batches,
):
    output_batches = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_bytes(map(batch, input_batches), limit=40)
    ]
    assert sum(output_batches, []) == sum(input_batches, [])
    assert all(
        len(texts) == 1 or texts and sum(map(len, filter(None, texts))) <= 40
        for texts in output_batches
    )


def test_small_batches_are_coalesced():
    assert list(
        map(len, rebatch_by_bytes([batch(["x" * 1000] * 3)] * 9, limit=10_000))
    ) == [10, 10, 7]

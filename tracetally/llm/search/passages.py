"""Split documents into overlapping passages, as sparse TF-IDF rows over hashed terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracetally.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tracetally.llm.common.words import (
    WHITESPACE_AND_PUNCTUATION_TABLE,
    Words,
    split_words,
)

NUM_TERMS = 2**18
# Sentinel that pads short passages and replaces duplicate terms within a passage.
NO_TERM = NUM_TERMS
_RUN_LENGTH = 8
_RUNS_PER_BATCH = 512


def extract_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), WHITESPACE_AND_PUNCTUATION_TABLE)


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids in ``[0, NUM_TERMS)`` (feature hashing)."""
    return (word_hashes & np.uint64(NUM_TERMS - 1)).astype(np.int32)


class Passages(NamedTuple):
    """The source text index, starting word offset and distinct terms of each passage."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray


def split_passages(words: Words, stride: int) -> Passages:
    """Split each full text into sliding windows of ``2 * stride`` words, ``stride`` words apart."""
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(-(-lengths // stride) - 1, 1), 0)
    block_offsets = lengths_to_offsets(counts + 1)
    blocks = np.full((block_offsets[-1], stride), NO_TERM, np.int32)
    blocks.ravel()[concat_ranges(block_offsets[:-1] * stride, lengths)] = (
        hashes_to_terms(words.hashes)
    )
    rows = concat_ranges(block_offsets[:-1], counts)
    terms = np.hstack([blocks[rows], blocks[rows + 1]])
    terms.sort(axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return Passages(
        offsets_to_row_indices(lengths_to_offsets(counts)),
        concat_ranges(0, counts) * stride,
        terms,
    )


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix, stored as row-major ``columns`` indices and per-row ``lengths``."""

    columns: np.ndarray
    lengths: np.ndarray

    def transposed(self, num_columns: int) -> IncidenceMatrix:
        """Return the transpose, given that this matrix has ``num_columns`` columns."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(num_columns)), kind="stable"
        )
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return IncidenceMatrix(
            rows[order], np.bincount(self.columns, minlength=num_columns)
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, using a tree reduction over runs that fit in CPU cache."""
        columns, lengths = self
        while True:
            run_counts = np.maximum(-(-lengths // _RUN_LENGTH), 1)
            run_offsets = lengths_to_offsets(run_counts)
            padded = np.full((run_offsets[-1], _RUN_LENGTH), len(dense))
            padded.ravel()[
                concat_ranges(run_offsets[:-1] * _RUN_LENGTH, lengths)
            ] = columns
            lookup = np.vstack([dense, np.zeros((1, dense.shape[1]), dense.dtype)])
            dense = np.empty((len(padded), lookup.shape[1]), lookup.dtype)
            indices = padded.T[: max(1, lengths.max(initial=0))]
            for start in range(0, len(padded), _RUNS_PER_BATCH):
                chunk = slice(start, start + _RUNS_PER_BATCH)
                lookup.take(indices[:, chunk], axis=0).sum(axis=0, out=dense[chunk])
            if len(dense) == len(lengths):
                return dense
            columns = np.arange(len(dense))
            lengths = run_counts

"""Latent semantic analysis of passages and benchmark items, using a distributed randomised SVD."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tracetally.llm.common.arrays import count_by_row, row_sums
from tracetally.llm.common.tasks import Batches, rebatch_by_bytes, sum_over_partitions
from tracetally.llm.common.words import Words
from tracetally.llm.search.passages import (
    NO_TERM,
    NUM_TERMS,
    IncidenceMatrix,
    split_passages,
    hashes_to_terms,
    extract_words,
)

_OVERSAMPLING = 8
PASSAGES_PER_BATCH = 2**13


def compute_idf(docs: DataFrame, stride: int) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages (0 for ``NO_TERM``) and the passage count."""

    def count_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        num_passages = 0
        for batch in rebatch_by_bytes(batches):
            terms = split_passages(extract_words(batch["text"]), stride).terms
            counts += np.bincount(terms.ravel(), minlength=NUM_TERMS + 1)
            num_passages += len(terms)
        counts[NO_TERM] = num_passages
        return counts

    counts = sum_over_partitions(docs.select("text"), count_terms, (NUM_TERMS + 1,))
    idf = np.log((counts[NO_TERM] + 1) / (counts + 1)) + 1
    idf[NO_TERM] = 0
    return idf.astype(np.float32), int(counts[NO_TERM])


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF feature space with binary term frequencies and one column per benchmark term.

    Other terms do not affect dot products with items, so they only contribute to passage norms.
    """

    idf: np.ndarray
    column_of: np.ndarray
    weights: np.ndarray
    items: IncidenceMatrix
    item_norms: np.ndarray

    @classmethod
    def of_items(cls, items: Words, idf: np.ndarray) -> TermSpace:
        """Build a term space from the vocabulary of ``items``."""
        terms, _, offsets = count_by_row(hashes_to_terms(items.hashes), items.offsets)
        vocab = np.unique(terms)
        term_to_column = np.full(NUM_TERMS + 1, -1, np.int32)
        term_to_column[vocab] = np.arange(len(vocab))
        norms = np.sqrt(row_sums(idf[terms] ** 2, offsets)).astype(np.float32)
        return cls(
            idf,
            term_to_column,
            idf[vocab],
            IncidenceMatrix(term_to_column[terms], np.diff(offsets)),
            norms,
        )

    def rows(self, terms: np.ndarray) -> tuple[IncidenceMatrix, np.ndarray]:
        """Return the passages' incidence matrix and their L2 norms over all ``terms``."""
        columns = self.column_of.take(terms)
        weights = self.idf.take(terms)
        in_vocab = columns >= 0
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        return (
            IncidenceMatrix(columns[in_vocab], np.count_nonzero(in_vocab, axis=1)),
            norms,
        )

    def project(
        self, rows: IncidenceMatrix, norms: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Compute ``A @ basis``, where ``A`` is the matrix of L2-normalised TF-IDF rows."""
        return rows.times(basis * self.weights[:, None]) / norms[:, None]

    def gram_times(
        self, rows: IncidenceMatrix, norms: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, with ``A`` as in :meth:`project`."""
        scaled = self.project(rows, norms, basis) / norms[:, None]
        return rows.transposed(len(basis)).times(scaled) * self.weights[:, None]


def compute_latent_basis(
    docs: DataFrame,
    space: TermSpace,
    num_passages: int,
    stride: int,
    rank: int,
    power_iterations: int,
) -> np.ndarray:
    """Compute the leading right singular vectors of the matrix of all passages and items.

    Items and passages get equal total weight, so the items stay well represented at any corpus
    size. Each pass multiplies a test matrix by the Gram matrix on the executors. The SVD is derived
    from the final product without another pass (Halko, Martinsson and Tropp, 2011, section 5.4).
    """
    shape = len(space.weights), min(len(space.weights), rank + _OVERSAMPLING)
    product = np.random.default_rng(0).standard_normal(shape)
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(product)[0].astype(np.float32)
        item_product = space.gram_times(
            space.items, space.item_norms, test_matrix
        ) / len(space.item_norms)
        product = (
            _multiply_corpus_gram(docs, space, test_matrix, stride)
            / max(num_passages, 1)
            + item_product
        )
    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ product)
    significant = eigvals > eigvals.max() * 1e-5
    svd = np.linalg.svd(
        product @ eigvecs[:, significant] / np.sqrt(eigvals[significant]),
        full_matrices=False,
    )
    return np.ascontiguousarray(svd[0][:, :rank], np.float32)


def _multiply_corpus_gram(
    docs: DataFrame, space: TermSpace, test_matrix: np.ndarray, stride: int
) -> np.ndarray:
    def multiply_partition(batches: Batches) -> np.ndarray:
        product = np.zeros(test_matrix.shape)
        for batch in rebatch_by_bytes(batches):
            terms = split_passages(extract_words(batch["text"]), stride).terms
            for start in range(0, len(terms), PASSAGES_PER_BATCH):
                rows, norms = space.rows(terms[start : start + PASSAGES_PER_BATCH])
                product += space.gram_times(rows, norms, test_matrix)
        return product

    return sum_over_partitions(
        docs.select("text"), multiply_partition, test_matrix.shape
    )

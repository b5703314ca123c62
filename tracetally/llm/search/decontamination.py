"""Detect and remove documents that contain verbatim or paraphrased benchmark items."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tracetally.llm.common.arrays import (
    count_by_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    spans,
)
from tracetally.llm.common.documents import (
    extract_doc_id,
    document_key,
    materialize_for_join,
    to_keyed_rows,
)
from tracetally.llm.common.tasks import Batches, rebatch_by_bytes, map_batches
from tracetally.llm.common.words import Words
from tracetally.llm.search.alignment import MatchEvidence, BenchmarkItem
from tracetally.llm.search.latent import (
    PASSAGES_PER_BATCH,
    TermSpace,
    compute_idf,
    compute_latent_basis,
)
from tracetally.llm.search.passages import (
    split_passages,
    hashes_to_terms,
    extract_words,
)
from tracetally.storage import create_intermediate_folder, materialize, scratch_folder

_SCORES_PER_BATCH = 2**17
_WORDS_PER_BATCH = 2**17
# Number of trailing words used as the answer when an item has no explicit answer.
_CLOSING_WORDS = 5
_EVIDENCE_SCHEMA = (
    "item_id bigint, in_order double, coverage double, has_answer boolean"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Candidate retrieval settings and leak detection thresholds.

    A passage is a candidate for an item if their latent cosine similarity is at least
    ``candidate_share`` times that of a verbatim copy. The surrounding span is a leak if it covers
    ``min_coverage`` of the item's IDF weight and contains ``min_in_order`` of its words in order
    (``min_in_order_with_answer`` if it also contains the answer). Items shorter than
    ``min_item_words`` are skipped because they can match by chance.

    The benchmark is searched in groups of about ``group_bytes`` to limit the data collected to the
    driver and sent to tasks. Each group takes ``power_iterations + 2`` passes over the corpus.
    """

    stride: int = 16
    rank: int = 96
    power_iterations: int = 0
    candidate_share: float = 0.35
    min_coverage: float = 0.5
    min_in_order: float = 0.6
    min_in_order_with_answer: float = 0.3
    min_item_words: int = 5
    group_bytes: int = 2**20

    def is_leak(self, evidence: MatchEvidence) -> bool:
        """Return whether the evidence meets the configured thresholds."""
        threshold = (
            self.min_in_order_with_answer if evidence.has_answer else self.min_in_order
        )
        return evidence.coverage >= self.min_coverage and evidence.in_order >= threshold


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find leaks of ``benchmark (item_id, text[, answer])`` in ``docs (doc_id, text)``.

    Every passage of every document is used to fit the latent space and is searched, without
    shuffling text. Case and ASCII punctuation are ignored. Returns one row per matching document
    and item: ``doc_id``, ``item_id``, and the best span's ``in_order`` (the longest common
    subsequence as a fraction of the item length), ``coverage`` and ``has_answer``.

    Null and empty texts never match, and the result is empty if either input is empty. Null ids
    are reported as null, identical items are each reported, and duplicate rows count once.
    Other columns are ignored.
    """
    leaks = _find_leak_matches(docs, benchmark, config)
    return leaks.select(
        extract_doc_id("key").alias("doc_id"), "item_id", *MatchEvidence._fields
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    leak_keys = _find_leak_matches(docs, benchmark, config).select("key")
    leak_keys = materialize_for_join(
        leak_keys, create_intermediate_folder(docs.sparkSession, "leaking")
    )
    return to_keyed_rows(docs).join(leak_keys, "key", "left_anti").select("row.*")


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("key"), col("text").cast("string"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_EVIDENCE_SCHEMA}"
    idf, num_passages = compute_idf(texts, config.stride)
    with scratch_folder(spark, "matches") as scratch:
        scratch.create()
        for items in _iter_item_batches(benchmark, config):
            space = TermSpace.of_items(extract_words(items["text"]), idf)
            basis = compute_latent_basis(
                texts,
                space,
                num_passages,
                config.stride,
                config.rank,
                config.power_iterations,
            )
            matches = map_batches(texts, _Matcher(items, space, basis, config), schema)
            matches.write.mode("append").parquet(scratch.path)
        matches = spark.read.schema(schema).parquet(scratch.path)
        best = F.max(struct(*MatchEvidence._fields)).alias("best")
        leaks = (
            matches.groupBy("key", "item_id")
            .agg(best)
            .select("key", "item_id", "best.*")
        )
        return materialize(leaks, create_intermediate_folder(spark, "leaks"))


def _iter_item_batches(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    ).distinct()
    num_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 8)
    ).first()[0]
    num_groups = math.ceil((num_bytes or 0) / config.group_bytes)
    for group_id in range(num_groups):
        group = items.where(
            pmod(xxhash64(*items.columns), num_groups) == group_id
        ).toArrow()
        group = group.sort_by([(name, "ascending") for name in items.columns])
        word_counts = np.diff(extract_words(group["text"].combine_chunks()).offsets)
        group = group.filter(word_counts >= max(1, config.min_item_words))
        if group.num_rows:
            yield group.combine_chunks().to_batches()[0]


class _Matcher:
    """Partition function that matches documents against one group of benchmark items."""

    def __init__(
        self,
        items: pa.RecordBatch,
        space: TermSpace,
        basis: np.ndarray,
        config: LeakSearchConfig,
    ):
        self._item_ids = items["item_id"]
        self._words = extract_words(items["text"])
        self._answers = extract_words(items["answer"])
        self._space = space
        self._basis = basis
        self._search = config
        latent = space.project(space.items, space.item_norms, basis)
        # Cosine similarity between each item and its projection onto the latent space.
        self._fidelity = np.maximum(np.linalg.norm(latent, axis=1), np.float32(1e-6))
        self._directions = np.ascontiguousarray(latent.T / self._fidelity)
        # Number of words by which a paraphrase and its answer may extend beyond a passage.
        self._reach = np.diff(self._words.offsets) * 3 // 2 + np.diff(
            self._answers.offsets
        )
        offsets = lengths_to_offsets(space.items.lengths)
        columns = space.items.columns
        self._entries = pd.Index(
            offsets_to_row_indices(offsets) * len(space.weights) + columns
        )
        self._first_entry = offsets[:-1]
        unique_hashes, _, unique_offsets = count_by_row(
            self._words.hashes, self._words.offsets
        )
        self._item_weights = row_sums(
            space.idf[hashes_to_terms(unique_hashes)], unique_offsets
        )

    def __call__(self, batches: Batches) -> Batches:
        get_item = lru_cache(maxsize=4096)(self._item)
        for batch in rebatch_by_bytes(batches):
            words, best = extract_words(batch["text"]), {}
            for doc_idx, start, stop, item_idx in self._stretches(words):
                evidence = get_item(item_idx).evidence(
                    words.hashes[start:stop].tolist()
                )
                if self._search.is_leak(evidence):
                    best[doc_idx, item_idx] = max(
                        evidence, best.get((doc_idx, item_idx), evidence)
                    )
            if best:
                doc_indices, item_indices = map(list, zip(*best))
                names = ["key", "item_id", *MatchEvidence._fields]
                key_columns = [
                    batch["key"].take(doc_indices),
                    self._item_ids.take(item_indices),
                ]
                yield pa.record_batch(
                    [*key_columns, *map(pa.array, zip(*best.values()))], names
                )

    def _stretches(self, words: Words) -> Iterator[list[int]]:
        """Yield ``[doc_idx, start, stop, item_idx]`` for spans that pass the coverage prefilter.

        The prefilter is vectorised over candidates and uses hashed terms. It can only
        overestimate coverage, and leaves few spans for word-level alignment.
        """
        columns = self._space.column_of[hashes_to_terms(words.hashes)]
        positions = np.flatnonzero(columns >= 0)
        columns = columns[positions]
        for docs, starts, items in self._candidates(words):
            first = words.offsets[docs]
            end = words.offsets[docs + 1]
            margin = self._reach[items]
            stops = np.minimum(first + starts + 2 * self._search.stride + margin, end)
            starts = np.maximum(first + starts - margin, first)
            low, high = np.searchsorted(positions, [starts, stops])
            for chunk in (
                slice(*bounds)
                for bounds in spans(lengths_to_offsets(high - low), _WORDS_PER_BATCH)
            ):
                lengths = high[chunk] - low[chunk]
                span_columns = columns[concat_ranges(low[chunk], lengths)]
                max_coverage = self._coverage_bound(span_columns, lengths, items[chunk])
                rows = np.column_stack(
                    [docs[chunk], starts[chunk], stops[chunk], items[chunk]]
                )
                yield from rows[max_coverage >= self._search.min_coverage].tolist()

    def _coverage_bound(
        self, columns: np.ndarray, lengths: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        space = self._space
        sizes = self._space.items.lengths[items]
        offsets = lengths_to_offsets(sizes)
        missing = space.weights[
            space.items.columns[concat_ranges(self._first_entry[items], sizes)]
        ]
        hits = self._entries.get_indexer(
            np.repeat(items * len(space.weights), lengths) + columns
        )
        shifts = np.repeat(offsets[:-1] - self._first_entry[items], lengths)
        missing[(hits + shifts)[hits >= 0]] = 0
        return 1 - row_sums(missing, offsets) / self._item_weights[items]

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document indices, start offsets and item indices of candidate passages."""
        passages = split_passages(words, self._search.stride)
        step = int(
            np.clip(_SCORES_PER_BATCH // len(self._fidelity), 1, PASSAGES_PER_BATCH)
        )
        for start in range(0, len(passages.terms), PASSAGES_PER_BATCH):
            rows, norms = self._space.rows(
                passages.terms[start : start + PASSAGES_PER_BATCH]
            )
            latent = self._space.project(rows, norms, self._basis)
            for i in range(0, len(norms), step):
                passage_indices, items = self._close(
                    latent[i : i + step], norms[i : i + step]
                )
                passage_indices += start + i
                yield passages.text[passage_indices], passages.start[
                    passage_indices
                ], items

    def _close(
        self, latent: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and item indices of pairs that meet the similarity threshold.

        The threshold scales with the ratio of the two norms, which equals the cosine similarity
        when one text contains the other.
        """
        ratios = norms[:, None] / self._space.item_norms
        cutoff = np.minimum(ratios, 1 / ratios) * (
            self._search.candidate_share * self._fidelity
        )
        return np.divmod(
            np.flatnonzero(latent @ self._directions >= cutoff), len(self._fidelity)
        )

    def _item(self, item_idx: int) -> BenchmarkItem:
        words = _get_word_hashes(self._words, item_idx)
        answer = _get_word_hashes(self._answers, item_idx)
        weights = self._space.idf[hashes_to_terms(words)]
        effective_answer = answer if len(answer) else words[-_CLOSING_WORDS:]
        return BenchmarkItem(
            words.tolist(), weights.tolist(), effective_answer.tolist()
        )


def _get_word_hashes(words: Words, text_idx: int) -> np.ndarray:
    return words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]

"""Training a recurrent language model on a whole corpus, and scoring documents with it."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tracetally.llm.common.arrays import count_by_row, to_list_array, row_sums
from tracetally.llm.common.documents import select_id_and_text
from tracetally.llm.common.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    sum_over_partitions,
)
from tracetally.llm.lm.gru import Adam, GRUNetwork
from tracetally.llm.lm.sequences import train_epoch, text_log_likelihoods
from tracetally.llm.lm.vocabulary import (
    RARE_ID,
    Vocabulary,
    count_tokens,
    tokenize_texts,
)
from tracetally.storage import create_intermediate_folder, materialize

# Enough text to pack many sequences per batch, even when one document is long.
_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``phases`` lists each phase's relative share of the documents and its learning rate. The
    models of all tasks are averaged after each phase. ``max_common_tokens`` limits how many token
    counts are sent to tasks; the remaining counts are joined, which does not affect the results.
    """

    hidden: int = 16
    words: int = 4096
    classes: int = 48
    window_steps: int = 16
    phases: tuple[tuple[int, float], ...] = ((1, 0.02), (7, 0.005))
    max_common_tokens: int = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialized ``counts (token, count)`` table of its corpus."""

    network: GRUNetwork
    parameters: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in ``docs (doc_id, text)`` and train on them for one epoch.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended.
    Tokens are identified by a 64-bit hash. Each task trains a copy of the network on its partition,
    and the copies are averaged, weighted by token count. The weights, but not the counts,
    therefore depend slightly on the partitioning.

    Null text is treated as empty, and duplicate rows are counted each time they occur. With no
    documents, the model gives the end token and an unseen word a probability of 0.5 each.
    """
    docs = select_id_and_text(docs)
    counts = materialize(
        count_tokens(docs),
        create_intermediate_folder(docs.sparkSession, "token-counts"),
    )
    vocabulary = Vocabulary.collect(counts, config.max_common_tokens, config.words)
    network = GRUNetwork(vocabulary.class_starts(config.classes), config.hidden)
    params = network.initial(vocabulary.smoothed_counts())

    bucket = pmod(
        xxhash64("doc_id"), sum(num_buckets for num_buckets, _ in config.phases)
    )
    first_bucket = 0
    for num_buckets, learning_rate in config.phases:
        phase_texts = docs.filter(
            bucket.between(first_bucket, first_bucket + num_buckets - 1)
        ).select("text")
        params = _train_and_average(
            phase_texts,
            network,
            params,
            vocabulary.only_modelled(),
            learning_rate,
            config.window_steps,
        )
        first_bucket += num_buckets
    return LanguageModel(network, params, vocabulary, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row of ``docs (doc_id, text)``, returning one row per input row.

    ``score`` is the model's log10 probability of the text. The network predicts the most frequent
    words, the end token, or a rare token whose probability is split among the other words in
    proportion to their count + 1. ``base_score`` is the log10 probability under a unigram model
    with add-one smoothing, over the same outcomes. ``n_tokens`` includes the end token, ``n_known``
    counts the tokens seen in training, and ``train_tokens`` is the number of training tokens.

    Null or empty text is scored as just the end token. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    partial_scores = _compute_partial_scores(select_id_and_text(docs), model)
    partial_scores = partial_scores.withColumn("row", monotonically_increasing_id())
    partial_scores = materialize(
        partial_scores, create_intermediate_folder(docs.sparkSession, "partial-scores")
    )
    uncommon_tokens = partial_scores.select("row", inline(arrays_zip("token", "times")))
    matched_tokens = uncommon_tokens.join(model.counts, "token")
    corrections = matched_tokens.groupBy("row").agg(
        F.sum("times").alias("more_known"),
        F.sum(col("times") * log10(col("count") + 1)).alias("more_score"),
    )
    joined = partial_scores.join(corrections, "row", "left").fillna(
        0, ["more_known", "more_score"]
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        (col("base_score") + col("more_score")).alias("base_score"),
        (col("score") + col("more_score")).alias("score"),
    )


def _train_and_average(
    texts: DataFrame,
    network: GRUNetwork,
    initial_params: np.ndarray,
    vocabulary: Vocabulary,
    learning_rate: float,
    window_steps: int,
) -> np.ndarray:
    def train_partition(batches: Batches) -> np.ndarray:
        params, num_tokens = initial_params.copy(), 0
        optimiser = Adam(params, learning_rate)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            ids = vocabulary.network_ids(
                vocabulary.places(tokenize_texts(batch["text"])[0])
            )
            train_epoch(network, params, optimiser, ids, window_steps)
            num_tokens += len(ids)
        return np.append(params.astype(np.float64), 1.0) * num_tokens

    weighted_sum = sum_over_partitions(
        texts, train_partition, (len(initial_params) + 1,)
    )
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else initial_params
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score with uncommon tokens treated as unseen, listing each ``token`` and its ``times``."""
    network = model.network
    params = model.parameters
    vocabulary = model.vocabulary
    log_total_mass = math.log10(vocabulary.total + vocabulary.distinct + 1)
    log_rare_mass = math.log10(vocabulary.smoothed_counts()[RARE_ID])

    def score_batches(batches: Batches) -> Batches:
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1.0)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            tokens, offsets = tokenize_texts(batch["text"])
            vocab_indices = vocabulary.places(tokens)
            ids = vocabulary.network_ids(vocab_indices)
            token_log_counts = log_counts[vocab_indices]
            rare_scores = row_sums(
                (token_log_counts - log_rare_mass) * (ids == RARE_ID), offsets
            )
            network_scores = text_log_likelihoods(
                network, params, ids, offsets
            ) / math.log(10)
            missing = np.flatnonzero(vocab_indices < 0)
            uncommon_tokens, counts, row_offsets = count_by_row(
                tokens[missing], np.searchsorted(missing, offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": row_sums(token_log_counts > 0, offsets).astype(np.int64),
                    "base_score": row_sums(token_log_counts - log_total_mass, offsets),
                    "score": network_scores + rare_scores,
                    "token": to_list_array(uncommon_tokens, row_offsets),
                    "times": to_list_array(counts, row_offsets),
                }
            )

    schema = """doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
        token array<bigint>, times array<bigint>"""
    return map_batches(docs, score_batches, schema)

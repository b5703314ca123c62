"""Tests for the GRU language model: numerical correctness, token counts and training."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.common.arrays import lengths_to_offsets
from tracetally.llm.lm.gru import END_ID, PADDING_ID, GRUNetwork
from tracetally.llm.lm.scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tracetally.llm.lm.sequences import text_log_likelihoods
from tracetally.llm.queries import language_model_scores

NETWORK = GRUNetwork(np.array([0, 1, 2, 5, 9]), hidden=3)


def random_parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(0, 0.7, len(NETWORK.initial(np.ones(9))))


def reference_log_probability(flat_params: np.ndarray, ids: list[int]) -> float:
    """Compute the log probability of one text directly from the GRU equations."""
    weights = NETWORK.weights(flat_params)
    starts = NETWORK.class_starts
    state, log_prob = np.zeros(3), 0.0
    for previous, target in zip([END_ID, *ids], ids):
        input_proj = (
            weights.from_input @ weights.embedding[previous] + weights.gate_bias[:, 0]
        )
        state_proj = weights.from_state @ state
        reset, update = np.split(1 / (1 + np.exp(-(input_proj + state_proj)[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_id = np.searchsorted(starts, target, "right") - 1
        class_scores = np.exp(weights.to_class @ [*state, 1])
        token_scores = np.exp(weights.to_token @ [*state, 1])
        log_prob += math.log(class_scores[class_id] / class_scores.sum())
        log_prob += math.log(
            token_scores[target]
            / token_scores[starts[class_id] : starts[class_id + 1]].sum()
        )
    return log_prob


def expected_unigram_stats(
    train_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text in eval_rows
    ]
    smoothed_total = total + len(counts) + 1
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 1) / smoothed_total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    flat_params = random_parameters()
    inputs, targets = rng.integers(0, 9, (2, 6, 4))
    targets[-2:, 0] = PADDING_ID
    window = inputs, targets, rng.normal(size=(3, 4))

    def loss(parameters: np.ndarray) -> float:
        return -NETWORK.log_likelihoods(parameters, *window)[0].sum()

    deltas = np.eye(len(flat_params)) * 1e-6
    expected = [
        (loss(flat_params + delta) - loss(flat_params - delta)) / 2e-6
        for delta in deltas
    ]
    assert NETWORK.gradient(flat_params, *window)[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_factored_softmax_sums_to_one():
    window = np.full((1, 9), 4), np.arange(9)[None], np.full((3, 9), 0.3)
    log_probs, _ = NETWORK.log_likelihoods(random_parameters(), *window)
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts():
    rng, flat_params = Random(0), random_parameters()
    texts = [
        [*rng.choices(range(1, 9), k=n), END_ID]
        for n in (3, 0, 5000, 40, 4000, 1500, 0)
    ]
    offsets = lengths_to_offsets(list(map(len, texts)))
    actual = text_log_likelihoods(NETWORK, flat_params, np.concatenate(texts), offsets)
    assert actual == pytest.approx(
        [reference_log_probability(flat_params, text) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize("max_common_tokens", [50, 2**22])
def test_counts_are_exact_and_untrained_network_matches_unigram_model(
    spark, max_common_tokens
):
    rng = Random(0)
    train_rows = [
        *((n, random_text(rng, 200)) for n in range(30)),
        *edge_case_documents()[4:],
    ]
    eval_rows = [(1, random_text(rng, 500).upper()), *edge_case_documents()]
    config = TrainingConfig(words=100, phases=(), max_common_tokens=max_common_tokens)
    model = train_language_model(documents(spark, train_rows), config)
    assert len(model.vocabulary.tokens) <= max_common_tokens + 1
    scores = score_documents(documents(spark, eval_rows), model).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), expected_unigram_stats(train_rows, eval_rows)
    )
    assert scores["score"].to_pylist() == pytest.approx(
        scores["base_score"].to_pylist(), rel=1e-5
    )


def test_model_learns_word_order(spark):
    rng = Random(0)

    def make_cyclic_sequence() -> list[str]:
        start = rng.randrange(20)
        return [f"w{i % 20}" for i in range(start, start + 100)]

    train_rows = [
        *((doc_id, " ".join(make_cyclic_sequence())) for doc_id in range(300)),
        (None, None),
    ]
    words = make_cyclic_sequence()
    eval_rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    model = train_language_model(documents(spark, train_rows))
    ordered, shuffled = (
        score_documents(documents(spark, eval_rows), model).sort("doc_id").collect()
    )
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    [row] = to_tuples(score_documents(documents(spark, [(1, "a b")]), model))
    assert row == pytest.approx((1, 3, 0, 0, 0.0, 3 * math.log10(0.5)))
    assert to_tuples(score_documents(documents(spark, []), model)) == []


def test_model_beats_unigram_baseline_on_sample_holdout(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    scores = language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(
        scores.drop_columns(["held_out", "score"]),
        expected_unigram_stats(train_rows, rows),
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(rows) - len(train_rows)
    assert held_out.score.sum() > 0.98 * held_out.base_score.sum()

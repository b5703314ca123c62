"""Quality model tests, evaluated on held-out rows. Low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    with_extra_columns,
    documents,
    edge_case_documents,
    random_text,
    table,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.quality.additive import BoostingConfig, fit_additive_model
from tracetally.llm.quality.classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tracetally.llm.quality.features import FEATURE_NAMES, extract_text_features
from tracetally.llm.queries import quality_scores


def labels(spark, rows):
    return with_extra_columns(table(spark, "doc_id bigint, quality int", rows))


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(pairs: int):
        model = fit_additive_model(
            features[:3000], targets[:3000] * 1.0, BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == targets[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.95
        and fit_and_evaluate(pairs=0)[1] < 0.6
    )


def test_additive_model_fits_non_monotonic_curve():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (20_000, 1))
    true_probs = 1 / (1 + np.exp(-2 * np.cos(features[:, 0] * 1.5)))
    model = fit_additive_model(features, (rng.random(len(features)) < true_probs) * 1.0)
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_features_are_computed_independently_per_text():
    features = extract_text_features(
        pa.array(["go", None, "Go go| go go!", "go! go! go!", ""])
    )
    rows = [dict(zip(FEATURE_NAMES, row)) for row in features]
    assert not features[1].any() and not features[4].any()
    assert [row["words"] for row in rows] == [1, 0, 4, 3, 0]
    assert [row["stutter_share"] for row in rows] == [0, 0, 0, 2 / 3, 0]
    assert (rows[2]["distinct_word_share"], rows[2]["markup_share"]) == (3 / 4, 1 / 13)


def test_filters_unseen_low_quality_text_despite_clean_prefix(spark):
    rng = Random(0)

    def make_text(doc_id: int) -> str:
        prefix = random_text(rng, 100)
        body = random_text(rng, rng.randrange(200, 400))
        low_quality = [body.replace(" ", " | "), body.upper(), "ka " * 300]
        return f"{prefix} {body if doc_id % 2 else rng.choice(low_quality)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    label_rows = [(n, n % 2) for n in range(300)] + [
        (1, 1),
        (None, 0),
        (301, None),
        (303, 7),
        (999, 0),
    ]
    docs = documents(spark, rows + edge_case_documents())
    model = train_quality_model(docs, labels(spark, label_rows))
    filtered_df = filter_by_quality(docs.filter("doc_id between 300 and 399"), model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[301::2])

    doc_ids, texts = zip(*edge_case_documents())
    scores = model.probabilities(extract_text_features(pa.array(texts))).tolist()
    expected = [
        (doc_id, score, int(score >= 0.3)) for doc_id, score in zip(doc_ids, scores)
    ]
    assert_same_rows(
        score_quality(documents(spark, edge_case_documents()), model), expected
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_training_sample_is_bounded_when_all_documents_share_an_id(spark):
    docs = documents(spark, [(1, "ka " * size) for size in range(50)])
    model = train_quality_model(docs, labels(spark, [(1, 1)]), max_labelled=9)
    assert model.intercept == pytest.approx(np.log(10))


def test_no_labels_give_neutral_scores_and_empty_input_gives_no_rows(spark):
    docs = documents(spark, [(1, "ka")])
    model = train_quality_model(docs, labels(spark, []))
    assert to_tuples(score_quality(docs, model)) == [(1, 0.5, 1)]
    assert to_tuples(score_quality(documents(spark, []), model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = to_tuples(quality_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, held_out, _, _ in rows
    )
    correct = [
        true_labels[n] == predicted
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    ]
    assert np.mean(correct) >= 0.95

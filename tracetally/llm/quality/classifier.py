"""Training a quality classifier on labelled documents, and scoring a corpus with it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tracetally.llm.common.tasks import Batches, map_batches, prepare_tasks
from tracetally.llm.quality.additive import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tracetally.llm.quality.features import FEATURE_NAMES, extract_text_features

THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a quality model on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    At most ``max_labelled`` labels are sampled by a hash of their id. Only the sample is
    broadcast, and only its features are collected. The text is the model's only input.

    Null ids and labels other than 0 and 1 are ignored. Duplicate rows count once; a document
    with both labels counts once for each. With no labelled text, every score is 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("double")
    ).distinct()
    # Pre-filter to about twice the limit so that the sort does not grow with the label count.
    fraction = (2 * max_labelled + 100) / max(valid_labels.count(), 1)
    candidates = valid_labels.where(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    sampled_labels = candidates.orderBy(xxhash64("doc_id"), "quality").limit(
        max_labelled
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    labelled = labelled.select(xxhash64("doc_id").alias("draw"), "quality", "text")

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            features = dict(zip(FEATURE_NAMES, extract_text_features(batch["text"]).T))
            yield pa.record_batch(
                {"draw": batch["draw"], "quality": batch["quality"], **features}
            )

    columns = ["quality", *FEATURE_NAMES]
    schema = ", ".join(["draw bigint", *(f"{name} double" for name in columns)])
    # Apply the limit again in case many distinct texts share an id.
    examples = map_batches(labelled, extract_features, schema).distinct()
    examples = examples.orderBy("draw", *columns).limit(max_labelled).select(*columns)
    matrix = examples.toArrow().to_pandas().to_numpy(float)
    return fit_additive_model(matrix[:, 1:], matrix[:, 0], config)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold, else 0).

    Every row is scored on its full text without a shuffle, so null ids and duplicate rows are
    preserved. Null text is treated as empty. Other columns are ignored, and empty input returns
    no rows.
    """
    scored = docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, keeping all columns."""
    return docs.where(_build_score_column(docs.sparkSession, model) >= threshold)


def _build_score_column(spark: SparkSession, model: AdditiveModel) -> Column:
    prepare_tasks(spark)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return quality_score(col("text").cast("string"))

"""Document quality classifier: an additive model over full-text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from loadloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from loadloom.llm.batches import map_chunks
from loadloom.llm.documents import text_or_empty
from loadloom.llm.text_statistics import FEATURES, text_statistics

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``label_col`` from document text, joining ``labels`` to ``docs`` on ``doc_id``.

    Training uses at most ``max_training_rows`` labelled documents, sampled by id hash, so the model is
    independent of row order and partitioning. Only features are collected from the texts, and no text is
    shuffled. Labels are ignored if they are not 0 or 1, conflict with each other or have no matching document.
    Duplicate rows count once. If there are no valid labels, the model scores every text as 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col(label_col).cast("double").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .filter(col("label").isin(0.0, 1.0))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_training_rows)
    )
    features_col = map_chunks(
        col("text"), lambda texts: list(text_statistics(texts)), "array<double>"
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_col.alias("features"))
        .distinct()
        .orderBy(sample_key, "doc_id", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.reshape(
        examples["features"].combine_chunks().flatten().to_numpy(), (-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting_config)


def quality_score(model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1 for the ``text`` column. Null text is scored as empty."""
    return map_chunks(
        text_or_empty(),
        lambda texts: model.probabilities(text_statistics(texts)),
        "double",
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates and null ids.

    Text is never truncated, and null text is scored as empty. A score equal to the threshold
    predicts 1. Other columns are ignored; empty input produces empty output.
    """
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(model) >= threshold)

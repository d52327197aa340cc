import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.additive_model import (
    BoostingConfig,
    fit_additive_model,
    fit_shallow_tree,
)
from loadloom.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from loadloom.llm.text_statistics import FEATURES, text_statistics
from loadloom.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

TEXTS = [
    generate_text(60, seed) if seed % 3 else "BUY!!! NOW!!! " * (5 + seed)
    for seed in range(60)
]


def make_labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return from_records(spark, rows, {"doc_id": "bigint", "quality": "int"})


def make_true_labels(spark):
    return make_labels(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(TEXTS))]
    )


def test_text_statistics_match_manual_counts_regardless_of_batch_contents():
    text = "aa b aa b\naa b aa b\nXY 12!"
    single_stats = text_statistics(pa.array([text]))
    batch_stats = text_statistics(pa.array(["aa b", "", text, "12! aa"]))
    assert batch_stats[2] == pytest.approx(single_stats[0])
    assert not batch_stats[1].any()
    expected = {
        "words": 10,
        "upper_case": 2 / 26,
        "mean_word_length": 1.7,
        "repeated_words": 0.6,
        "repeated_word_pairs": 0.5,
        "repeated_five_word_runs": 0.2,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: single_stats[0, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_shallow_tree_splits_where_residuals_change():
    tree = fit_shallow_tree(
        np.array([2.0, 2.0, -1.0, -1.0, -1.0]), np.ones(5), depth=1, penalty=1.0
    )
    assert tree == pytest.approx([4 / 3, 4 / 3, -0.75, -0.75, -0.75])


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def held_out_accuracy(model):
        return ((model.probabilities(features[4000:]) >= 0.5) == labels[4000:]).mean()

    pairwise_model, main_effects_model = (
        fit_additive_model(
            features[:4000], labels[:4000] * 1.0, BoostingConfig(pairs=n)
        )
        for n in (1, 0)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        held_out_accuracy(pairwise_model) > 0.95
        and held_out_accuracy(main_effects_model) < 0.6
    )


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    scored = by_id(queries.quality_scores(spark, data_dir))
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored.values()
    )
    held_out_labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        is_correct = [
            scored[row["doc_id"]]["predicted"] == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9


def test_model_is_unaffected_by_row_order_duplicates_and_invalid_labels(spark):
    docs = make_documents(spark, [*TEXTS, "disputed"])
    labels = make_true_labels(spark)
    invalid_labels = make_labels(
        spark, [(None, 1), (1, None), (2, 7), (999, 0), (60, 0), (60, 1)]
    )
    baseline_model = fit_quality_model(docs, labels, max_training_rows=40)
    noisy_docs = with_clashing_columns(docs.union(docs)).repartition(5)
    noisy_labels = labels.union(invalid_labels).union(labels)
    noisy_model = fit_quality_model(noisy_docs, noisy_labels, max_training_rows=40)
    assert collect_dicts(score_quality(docs, noisy_model), "doc_id") == collect_dicts(
        score_quality(docs, baseline_model), "doc_id"
    )


def test_filter_keeps_prose_with_all_columns_and_edge_case_texts_are_scored(spark):
    model = fit_quality_model(make_documents(spark, TEXTS), make_true_labels(spark))
    docs = with_clashing_columns(
        make_documents(spark, [generate_text(60, 100), "WIN!!! BIG!!! " * 30])
    )
    assert collect_dicts(filter_by_quality_score(docs, model)) == collect_dicts(
        docs.filter("doc_id = 0")
    )
    scores = [
        score
        for _, score in collect_tuples(
            score_quality(make_documents(spark, EDGE_CASE_TEXTS), model),
            "doc_id",
            "score",
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_model_fitted_without_labels_accepts_all_documents(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert set(
        collect_tuples(
            score_quality(make_documents(spark, EDGE_CASE_TEXTS), model),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    assert score_quality(make_documents(spark, []), model).collect() == []

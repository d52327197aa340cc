import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadloom.llm import queries
from loadloom.llm.attention import (
    Architecture,
    AttentionModel,
    Network,
    iter_window_batches,
)
from loadloom.llm.language_model import TrainingConfig, score_documents, train
from loadloom.llm.lexicon import SUBWORD_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts

SMALL_ARCHITECTURE = Architecture(
    context=6, overlap=2, width=4, classes=4, embedded=5, windows_per_batch=3
)
END, VOCABULARY = 0, 8


def pack_sequences(sequences):
    return np.concatenate([[*seq, END] for seq in sequences]), np.cumsum(
        [0, *(len(seq) + 1 for seq in sequences)]
    )


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(
        np.arange(VOCABULARY) ** 2, SMALL_ARCHITECTURE, seed=0
    )
    rng = np.random.default_rng(1)
    pair_counts = np.unique(
        untrained.subwords.cells(*rng.integers(VOCABULARY, size=(2, 200))),
        return_counts=True,
    )
    subwords = untrained.subwords.with_pair_counts(*pair_counts)
    return AttentionModel(
        SMALL_ARCHITECTURE, rng.normal(0, 0.7, len(untrained.weights)), subwords
    )


def reference_next_subword_distribution(model, history):
    """Compute the next-subword distribution for one window's history using the standard single-position formulas."""
    weights = model.sizes.named(model.weights)
    inputs = (
        weights.embedding[model.subwords.row_of[history]]
        + weights.position[: len(history)]
    )
    attention = np.exp(inputs @ weights.key @ (inputs[-1] @ weights.query))
    hidden = inputs[-1] + attention / attention.sum() @ inputs @ weights.value
    exp_logits = np.exp(hidden @ weights.output + weights.bias)
    within_class_probs = np.exp(
        model.subwords.log_shares(history[-1], np.arange(len(model.subwords.class_of)))
    )
    return (exp_logits / exp_logits.sum())[model.subwords.class_of] * within_class_probs


def reference_base_scores(texts, is_held_out):
    """Compute the expected ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for ``(doc_id, text)`` pairs."""
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in texts]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    return {
        doc_id: {
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": round(total - 0.1 * (len(counts) + 1)),
            "base_score": pytest.approx(
                sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
                abs=1e-7,
            ),
        }
        for doc_id, tokens in tokenized_docs
    }


def assert_base_scores(rows, expected):
    for row in rows:
        assert {name: row[name] for name in expected[row["doc_id"]]} == expected[
            row["doc_id"]
        ]
        assert -math.inf < row["score"] < 0


def test_batched_scoring_is_causal_and_scores_each_subword_once(model):
    sequences = [
        np.random.default_rng(length).integers(1, VOCABULARY, length).tolist()
        for length in range(20)
    ]
    stride = SMALL_ARCHITECTURE.context - SMALL_ARCHITECTURE.overlap
    expected = []
    for seq in sequences:
        inputs, total = [END, *seq], 0.0
        for i, target in enumerate([*seq, END]):
            distribution = reference_next_subword_distribution(
                model,
                inputs[
                    max(0, i - SMALL_ARCHITECTURE.overlap) // stride * stride : i + 1
                ],
            )
            assert distribution.sum() == pytest.approx(1)
            total += math.log10(distribution[target])
        expected.append(total)
    assert model.log10_probabilities(*pack_sequences(sequences)) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(model):
    (windows,) = iter_window_batches(
        *pack_sequences([[7, 6, 1, 7, 5, 2, 6], [3, 7]]),
        replace(SMALL_ARCHITECTURE, overlap=0),
    )

    def loss(weights):
        return -np.log(Network(replace(model, weights=weights)).forward(windows))[
            windows.counted
        ].sum()

    network = Network(model)
    network.forward(windows)
    steps = 1e-6 * np.eye(model.weights.size)
    numerical_gradient = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert network.backward(windows) == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_learns_dependencies_beyond_previous_subword():
    first_ids = np.random.default_rng(0).integers(2, 6, 20_000)
    ids, offsets = pack_sequences(
        [[first_id, 1, 1, 1, first_id] for first_id in first_ids]
    )
    architecture = Architecture(
        context=6, overlap=2, width=8, classes=6, embedded=6, windows_per_batch=32
    )
    trained = AttentionModel.untrained(
        np.bincount(ids), architecture, seed=0
    ).trained_on(ids, offsets, 0.2, seed=0)
    match_prob, mismatch_prob = 10 ** trained.log10_probabilities(
        *pack_sequences([[2, 1, 1, 1, 2], [2, 1, 1, 1, 3]])
    )
    assert match_prob > 0.2 and mismatch_prob < 0.01


def test_rare_subword_scores_are_order_sensitive_in_large_vocabulary(spark):
    common = list(range(1, 3000))
    rare = list(range(3000, 6000))
    sequences = [common] * 4 + [rare] * 3
    rows = [
        (doc_id, pack_sequences([seq])[0].astype(SUBWORD_DTYPE).tobytes())
        for doc_id, seq in enumerate(sequences)
    ]
    counts = np.bincount(pack_sequences(sequences)[0], minlength=6100)
    model = train(
        spark.createDataFrame(rows, "doc_id bigint, subwords binary"),
        counts,
        Architecture(),
        TrainingConfig(),
    )
    in_order_score, reversed_score = model.log10_probabilities(
        *pack_sequences([rare, rare[::-1]])
    ) / len(rare)
    assert in_order_score > reversed_score + 1
    assert len(set(model.subwords.row_of[counts > 0])) == 6000
    for previous_id in (1, 2999, 5998, 6050):
        assert reference_next_subword_distribution(
            model, [previous_id]
        ).sum() == pytest.approx(1, abs=1e-5)


def test_word_statistics_match_reference_counts(spark, data_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    rows = collect_dicts(queries.language_model_scores(spark, data_dir))
    assert len(rows) == len(texts)
    assert_base_scores(
        rows,
        reference_base_scores(
            texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
        ),
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_edge_case_counts_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, without_broadcasts, common_words
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(200, seed) for seed in range(8))]
    docs = make_documents(spark, texts)
    duplicated_docs = with_clashing_columns(docs.union(docs))
    rows = collect_dicts(
        score_documents(
            duplicated_docs, col("doc_id") % 4 == 1, common_words=common_words
        )
    )
    assert len(rows) == 2 * len(texts)
    assert_base_scores(
        rows,
        reference_base_scores(
            2 * list(enumerate(texts)), lambda doc_id: doc_id % 4 == 1
        ),
    )


def test_sharded_training_improves_scores_and_is_independent_of_partitioning_and_held_out_texts(
    spark,
):
    texts = [generate_text(300, seed) for seed in range(200)]
    config = TrainingConfig(shard_subwords=30_000)
    held_out = col("doc_id") >= 190
    trained = by_id(
        score_documents(make_documents(spark, texts), held_out, training=config)
    )
    repartitioned_docs = make_documents(spark, [*texts, "#@!? " * 300]).repartition(5)
    retrained = by_id(score_documents(repartitioned_docs, held_out, training=config))
    untrained = by_id(
        score_documents(
            repartitioned_docs, held_out, training=TrainingConfig(learning_rate=0.0)
        )
    )
    for doc_id in range(190, 200):
        assert retrained[doc_id]["score"] == pytest.approx(
            trained[doc_id]["score"], rel=1e-6
        )
        assert trained[doc_id]["score"] > 0.9 * untrained[doc_id]["score"]
        assert (
            retrained[200]["score"] / retrained[200]["n_subwords"]
            < retrained[doc_id]["score"] / retrained[doc_id]["n_subwords"]
        )


def test_handles_empty_training_set_and_empty_corpus(spark):
    rows = collect_dicts(
        score_documents(
            make_documents(spark, ["a b", None], doc_id=[None, 1]), lit(True)
        )
    )
    assert_base_scores(
        rows, reference_base_scores([(None, "a b"), (1, None)], lambda doc_id: True)
    )
    assert score_documents(make_documents(spark, []), lit(False)).collect() == []

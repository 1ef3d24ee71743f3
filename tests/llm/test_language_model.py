"""Tests for the language model: unigram scores, gradients, normalisation and improvement on held-out data."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.language_model import fit_language_model, score_documents
from playmart.llm.log_bilinear import (
    CONTEXT_SIZE,
    NUM_NOISE_SAMPLES,
    LogBilinear,
    Trainer,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    lowered,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import get_sample_folder


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*words(lowered(text)), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*words(lowered(text)), None]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / total) for count in token_counts
        )


def make_random_network(vocab_size):
    network = LogBilinear.untrained(
        np.random.default_rng(0).dirichlet(np.ones(vocab_size)), seed=0
    )
    return replace(
        network,
        weights=np.random.default_rng(1)
        .normal(0, 0.5, network.weights.shape)
        .astype(np.float32),
    )


def test_probabilities_sum_to_one_in_any_context():
    contexts = np.repeat(CONTEXT_SIZE + np.array([[5], [300], [77]]), 300, axis=1)
    assert np.exp(
        make_random_network(300).log_probabilities(contexts, np.arange(300))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_difference_of_contrastive_objective():
    network = make_random_network(6)
    symbols = np.array([0, 3, 3, 5, 1, 0, 2, 4])
    rows = np.vstack(
        [network.contexts(symbols, np.arange(8)), network.target_rows(symbols)]
    )

    def objective(weights):
        predictions = sum(
            weights[rows[lag]] * weights[lag] for lag in range(CONTEXT_SIZE)
        )
        log_odds = np.stack(
            [predictions @ weights[targets].T for targets in rows[CONTEXT_SIZE:]]
        ) - math.log(NUM_NOISE_SAMPLES)
        return -np.logaddexp(0, (1 - 2 * np.eye(8)) * log_odds).sum()

    step = np.random.default_rng(2).normal(0, 1e-5, network.weights.shape)
    finite_difference = (
        objective(network.weights + step) - objective(network.weights - step)
    ) / 2
    assert (Trainer(network, 0.1, 0).gradient(rows) * step).sum() == pytest.approx(
        finite_difference, rel=1e-3
    )


def test_untrained_network_matches_unigram_scores_across_all_vocabulary_tiers(
    spark, no_broadcast
):
    rng = random.Random(12)
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        *[generate_text(rng, 50, vocabulary=300) for _ in range(30)],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "unseen " * 3000,
        generate_text(rng, 100_000, vocabulary=600),
    ]
    model = fit_language_model(
        corpus(spark, train_texts), neural_tokens=20, broadcast_tokens=60, epochs=0
    )
    docs = corpus(spark, texts)
    actual = collect_by_doc_id(
        score_documents(docs.union(docs), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = [
        (*row, row[-1])
        for row in reference_unigram_scores(train_texts, texts)
        for _ in range(2)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def test_network_learns_word_order(spark):
    rng = random.Random(13)
    ordered_texts = [
        " ".join(f"w{(start + step) % 40}" for step in range(100))
        for start in rng.choices(range(40), k=4000)
    ]
    model = fit_language_model(corpus(spark, ordered_texts))
    shuffled_text = " ".join(rng.sample(ordered_texts[0].split(), 100))
    scores = score_documents(corpus(spark, [ordered_texts[0], shuffled_text]), model)
    (base_score, ordered_score), (_, shuffled_score) = collect_by_doc_id(
        scores, "base_score", "score"
    )
    assert shuffled_score < base_score < base_score / 2 < ordered_score < 0


def test_network_learns_tail_word_order_with_broadcast_or_joined_counts(spark):
    rng = random.Random(19)
    ordered_texts = [
        " ".join(f"w{(start + step) % 40}" for step in range(100))
        for start in rng.choices(range(40), k=4000)
    ]
    model = fit_language_model(corpus(spark, ordered_texts), neural_tokens=2)
    docs = corpus(
        spark,
        [
            ordered_texts[0],
            " ".join(rng.sample(ordered_texts[0].split(), 100)),
            "w10 unseen-w11 w12",
        ],
    )
    scores = collect_by_doc_id(score_documents(docs, model), "base_score", "score")
    (base_score, ordered_score), (_, shuffled_score), _ = scores
    assert shuffled_score < base_score < base_score / 2 < ordered_score < 0
    joined_scores = collect_by_doc_id(
        score_documents(docs, replace(model, frequent=model.frequent.iloc[:5])),
        "base_score",
        "score",
    )
    assert np.array(joined_scores) == pytest.approx(np.array(scores), rel=1e-5)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = [row["text"] for _, row in sorted(read_sample_rows("sf0.01").items())]
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))]
    )
    expected = np.array(
        list(
            reference_unigram_scores(
                [text for text, is_held_out in zip(texts, held_out) if not is_held_out],
                texts,
            )
        )
    )
    scores = (
        queries.language_model_scores(spark, get_sample_folder("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert scores[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected, rel=1e-9
    )
    assert (scores["held_out"] == held_out).all() and set(scores["train_tokens"]) == {
        expected[~held_out, 0].sum()
    }
    assert (scores["score"] > scores["base_score"])[held_out].mean() > 0.85

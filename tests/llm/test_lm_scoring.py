from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import lm_scoring
from larder.llm.lm_scoring import fit_language_model, score_texts
from larder.llm.maxent import MaxentModel, Vocabulary
from larder.llm.queries import report_language_model_scores
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

TRAINING_ROWS = [
    *make_edge_case_rows(),
    *(
        (index, generate_text(index, 20, 300) + " Red green BLUE" * 5)
        for index in range(200)
    ),
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(spark, TRAINING_ROWS), max_listed=100, hash_bits=10
    )


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    word_counts = pa.table(
        {"word": [f"w{index}" for index in range(3000)], "count": rng.zipf(1.7, 3000)}
    )
    model = MaxentModel.untrained(
        Vocabulary.of(word_counts, word_counts["count"].to_numpy().sum() + 3001),
        hash_bits=6,
    )
    return replace(
        model, weights=rng.normal(0, 0.5, model.weights.shape).astype(np.float32)
    )


def test_conditional_probabilities_sum_to_one(random_model):
    smoothed_counts = random_model.vocabulary.counts + 1
    token_ids = np.array(
        [[5, 17, 2000, next_id] for next_id in range(len(smoothed_counts))]
    )
    gains = random_model.gains(
        token_ids.ravel(), 4 * np.arange(len(smoothed_counts) + 1)
    )[3::4]
    assert (
        10**gains * smoothed_counts / smoothed_counts.sum()
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 3001, 300), np.array([0, 1, 3, 300])
    direction = rng.normal(0, 1, random_model.weights.shape).astype(np.float32)
    observed, expected = random_model.gradient_terms([batch])
    gain_plus, gain_minus = (
        replace(random_model, weights=random_model.weights + step * direction)
        .gains(*batch)
        .sum()
        * np.log(10)
        for step in (0.01, -0.01)
    )
    assert (gain_plus - gain_minus) / 0.02 == pytest.approx(
        ((observed - expected) * direction).sum(), rel=0.01
    )


def test_counts_and_base_scores_match_brute_force_with_truncated_vocabulary(
    spark, model
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [
        *make_edge_case_rows(),
        (1, "never seen RED Éé"),
        (2, generate_text(9999, 500)),
    ]
    expected = [
        (
            len(words),
            sum(word in counts for word in words),
            sum(log10((counts[word] + 1) / smoothed_total) for word in words),
        )
        for words in (tokenize(text) for _, text in rows)
    ]
    actual = (
        score_texts(create_documents_df(spark, rows), model)
        .select("n_tokens", "n_known", "base_score")
        .collect()
    )
    assert (model.train_tokens, model.distinct) == (counts.total(), len(counts))
    assert len(model.maxent.vocabulary.words) <= 100
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_training_word_order_scores_higher_than_reversed(spark, model):
    rows = [(1, "red green blue " * 5), (2, "blue green red " * 5)]
    training_order, reversed_order = (
        score_texts(create_documents_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert training_order.base_score == pytest.approx(reversed_order.base_score)
    assert (
        0
        > training_order.score
        > max(training_order.base_score, reversed_order.score) + 5
    )


def test_training_does_not_depend_on_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_TASK", 2500)
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    retrained_model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS[::-1], partitions=4),
        max_listed=100,
        hash_bits=10,
    )
    assert np.allclose(retrained_model.maxent.weights, model.maxent.weights, atol=1e-3)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    row = score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores_df = report_language_model_scores(spark, f"{data_dir}/sf0.01").filter(
        "held_out"
    )
    assert (
        scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )

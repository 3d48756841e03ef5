"""Tests for unigram counts against brute force, and for network normalisation and held-out scores."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonledger.llm.language_model import score, train_language_model
from lessonledger.llm.log_bilinear import LogBilinearModel, ModelShape
from lessonledger.llm.queries import language_model_scores
from tests.llm.corpora import (
    documents,
    lower_words,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
)
from tests.support.frames import rows

SMALL_SHAPE = ModelShape(context=2, dimensions=8, classes=4, class_size=5)


def test_untrained_network_and_unigram_baseline_match_brute_force(spark):
    train_rows = (
        [(n, generate_prose(n, n)) for n in range(40)]
        + edge_case_rows()[::2]
        + duplicate_and_null_id_rows()
    )
    eval_rows = (
        [(n, generate_prose(n, n)) for n in range(30, 60)]
        + edge_case_rows()
        + duplicate_and_null_id_rows()
    )
    counts = Counter(
        token for _, text in train_rows for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                base_score,
            )
        )

    model = train_language_model(documents(spark, train_rows), SMALL_SHAPE, rounds=0)
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    actual = rows(score(documents(spark, eval_rows), model, block_bytes=20_000))
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=1e-10)
        assert actual_row[4] == pytest.approx(expected_row[3], rel=1e-5)


def test_network_learns_word_order_and_stays_normalised():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 18, (400_000, 2))
    targets = (contexts[:, 1] + 7) % 18
    network = LogBilinearModel(SMALL_SHAPE, np.append(np.full(18, 1 / 18), [0, 0]))
    network.learn(contexts, targets, rng)
    assert np.exp(network.log_probabilities(contexts[:500], targets[:500])).mean() > 0.8
    for context in contexts[:5]:
        probabilities = np.exp(
            network.log_probabilities(np.tile(context, (20, 1)), np.arange(20))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir).filter("held_out")
    gain = scores_df.agg(
        (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain > 0.05


def test_score_is_independent_of_adjacent_documents(spark):
    model = train_language_model(
        documents(spark, edge_case_rows() + duplicate_and_null_id_rows()),
        SMALL_SHAPE,
        rounds=1,
    )
    corpus = [(n, "the of and" if n % 2 else generate_prose(n, 5)) for n in range(60)]
    scored_rows = score(documents(spark, corpus), model).collect()
    scores = [row.score for row in scored_rows if row.doc_id % 2]
    assert scores == pytest.approx([scores[0]] * 30, rel=1e-5)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []), SMALL_SHAPE, rounds=1)
    ((*id_and_counts, base_score, neural_score),) = rows(
        score(documents(spark, [(1, "new words")]), model)
    )
    assert (id_and_counts, base_score, neural_score) == (
        [1, 3, 0],
        0,
        pytest.approx(3 * math.log10(0.5)),
    )

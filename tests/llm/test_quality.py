"""Tests for the quality rules against brute force, and the classifier against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from lessonledger.llm.host_rules import (
    SYMBOLS,
    apply_host_rules,
    estimate_host_failure_rates,
)
from lessonledger.llm.labellers import ABSTAIN, BAD, GOOD
from lessonledger.llm.quality_classifier import (
    classify,
    fit_label_model,
    train_classifier,
)
from lessonledger.llm.queries import document_quality
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
    words,
)
from tests.support.frames import row_multiset, create_df, rows, read_input_rows


def brute_force_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in SYMBOLS for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_rule_counts_match_brute_force(spark):
    fragments = ["a ", "b ", "a\n", "b\r\n", "#|> ", " \n", "😀 "]
    corpus = [
        (n, "".join(random.Random(n).choices(fragments, k=n))) for n in range(120)
    ]
    corpus += edge_case_rows() + duplicate_and_null_id_rows()
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = apply_host_rules(documents(spark, corpus)).select(
        "doc_id", *metric_columns
    )
    assert row_multiset(result_df) == Counter(
        (doc_id, *brute_force_counts(text)) for doc_id, text in corpus
    )


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark):
    host_counts = {f"fair{n}": (38, 2) for n in range(30)}
    host_counts |= {"spam": (4, 56), "tiny": (1, 2), None: (1, 50)}
    corpus = [
        (0, generate_prose(0, 30) if n < n_passing else "too short", "en", host)
        for host, (n_passing, n_failing) in host_counts.items()
        for n in range(n_passing + n_failing)
    ]
    accepted_counts_df = (
        apply_host_rules(documents(spark, corpus)).groupBy("host").agg(count_if("kept"))
    )
    assert dict(rows(accepted_counts_df)) == {
        host: n_passing for host, (n_passing, _) in host_counts.items()
    } | {"spam": 0}


def test_prior_is_estimated_from_host_failure_rates(spark):
    rng = np.random.default_rng(0)
    failures = rng.random((2000, 15)) < rng.beta(2, 8, (2000, 1))
    outcomes = [
        (str(host), failed)
        for host, host_failures in enumerate(failures.tolist())
        for failed in host_failures
    ]
    rates_df = estimate_host_failure_rates(
        create_df(spark, "host string, failed boolean", [*outcomes, ("new", True)])
    )
    smoothed_rate = rates_df.filter("host = 'new'").first().host_rate
    assert smoothed_rate == pytest.approx((2 + 1) / (10 + 1), abs=0.015)


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        np.column_stack([accuracies] * 2), abs=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posteriors(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.02
    )


def test_classifier_agrees_with_held_out_labels(spark, large_sample_dir):
    predictions = dict(
        rows(document_quality(spark, large_sample_dir).select("doc_id", "kept"))
    )
    labels = read_input_rows(large_sample_dir, "labels")
    confusion_matrix = Counter(
        (label, predictions[doc_id]) for doc_id, label, _ in labels
    )
    assert (
        confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    ), confusion_matrix
    assert (
        confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]
    ), confusion_matrix


def test_classifier_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    clean_rows = [
        (n, generate_prose(n, 20 + n)) for n in range(100)
    ] + duplicate_and_null_id_rows()
    docs_df = documents(spark, clean_rows + [(200, None), (201, ""), (202, " \n")])
    classifier = train_classifier(docs_df, max_training_docs=50)
    assert row_multiset(
        classify(docs_df, classifier).filter("kept").select("doc_id", "text")
    ) == Counter(clean_rows)
    retrained = train_classifier(docs_df.repartition(3), max_training_docs=50)
    assert np.array_equal(classifier.weights, retrained.weights)


def test_classifier_returns_valid_probabilities_for_edge_cases(spark):
    docs_df = documents(spark, edge_case_rows())
    result_df = classify(docs_df, train_classifier(docs_df))
    assert result_df.columns == docs_df.columns
    assert result_df.filter(
        "quality BETWEEN 0 AND 1 AND block = 'block'"
    ).count() == len(edge_case_rows())

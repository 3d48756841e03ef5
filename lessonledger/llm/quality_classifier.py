"""A weakly supervised quality classifier that requires no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation (Dawid and Skene,
1979) over the full corpus estimates each function's accuracy on good and bad text, which converts
a document's votes into a soft label. A linear scorer over hashed features is trained on those
labels, so it generalises to texts on which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from lessonledger.llm.arrays import unpack_column, pack_binary_column, sum_segments
from lessonledger.llm.batches import (
    configure_arrow_batch_size,
    rebatch_by_bytes,
    map_batches,
)
from lessonledger.llm.blocks import document_columns
from lessonledger.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    TextBatch,
)
from lessonledger.sources.filesystem import write_commit, read_latest_commit

# Prior vote accuracy on bad text and on good text, and the strength of that prior
# as a number of votes.
_PRIOR_ACCURACIES = np.array([0.5, 0.98])
_PRIOR_PSEUDO_COUNT = 10
_EM_ITERATIONS = 200
_STEPS = 600
_STEP_DOCUMENTS = 256
_STEP_SIZE = 0.5
_DECAY = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labelling function's per-class ``accuracies``.

    Accuracy differs between bad and good documents because each function detects only one kind of
    low-quality text. Abstentions are treated as uninformative.
    """

    good_share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of votes."""
        accuracy_on_bad, accuracy_on_good = self.accuracies.T
        good_evidence = (votes == GOOD) @ np.log(
            accuracy_on_good / (1 - accuracy_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(accuracy_on_bad / (1 - accuracy_on_good))
        return _sigmoid(
            good_evidence
            - bad_evidence
            + np.log(self.good_share / (1 - self.good_share))
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size classifier: a label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def quality(self, text: Column) -> Column:
        """Return the probability that a text is good, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            texts = TextBatch(batch["text"])
            margins = _compute_margins(weights, *texts.features(len(weights)))
            return _sigmoid(margins + bias) * (texts.words.counts > 0)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = map(
                score_batch, rebatch_by_bytes([pa.record_batch({"text": texts})])
            )
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(text.cast("string"))


def train_classifier(
    docs: DataFrame, max_training_docs: int = 10_000, num_features: int = 8192
) -> QualityClassifier:
    """Fit the label model on all documents and the scorer on at most ``max_training_docs``.

    Sampling is hash-based, so the result is deterministic regardless of partitioning. Only the
    sample's hashed features and the vote pattern counts are collected to the driver. Texts without
    words are ignored; if the corpus has no other texts, the classifier accepts any text that
    contains a word.
    """
    corpus_df = docs.select(*document_columns())
    vote_patterns = (
        map_batches(corpus_df.select("text"), _compute_votes, "votes binary")
        .groupBy("votes")
        .count()
    )
    vote_patterns = vote_patterns.toArrow().sort_by("votes")
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(_unpack_votes(vote_patterns["votes"]), counts)

    # The filter skips feature extraction for most rows; the limit enforces the sample size cap.
    hashed_df = corpus_df.select(
        "text", (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    )
    examples_df = map_batches(
        hashed_df.filter(col("draw") * int(counts.sum()) <= 1.1 * max_training_docs),
        lambda batch: _build_training_examples(batch, num_features),
        "draw double, votes binary, buckets binary, values binary",
    )
    examples_df = (
        examples_df.filter(length("buckets") > 0)
        .orderBy("draw")
        .limit(max_training_docs)
    )
    return QualityClassifier(
        label_model, *_fit_scorer(examples_df.toArrow(), label_model, num_features)
    )


def classify(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` score and a ``kept`` flag for scores at or above ``threshold``.

    Requires no shuffle. Existing columns with those names are overwritten and all others are
    preserved. Null and empty texts are not marked ``kept``, and long texts are not truncated. Ids
    are ignored, so rows with null or duplicate ids are scored normally. Empty input produces empty
    output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored_df = docs.withColumn("quality", classifier.quality(col("text")))
    return scored_df.withColumn("kept", col("quality") >= threshold)


def save_classifier(
    spark: SparkSession, classifier: QualityClassifier, folder: str
) -> None:
    """Save the classifier as the latest in ``folder`` so later crawls are scored consistently."""
    commit = {
        "good_share": classifier.labels.good_share,
        "accuracies": classifier.labels.accuracies.tolist(),
        "weights": classifier.weights.tolist(),
        "bias": classifier.bias,
    }
    write_commit(spark, folder, commit)


def load_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Load the latest classifier from ``folder``."""
    if not (commit := read_latest_commit(spark, folder)):
        raise FileNotFoundError(f"no classifier is saved in {folder}")
    label_model = LabelModel(commit["good_share"], np.array(commit["accuracies"]))
    return QualityClassifier(label_model, np.array(commit["weights"]), commit["bias"])


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to vote patterns by expectation-maximisation.

    Pattern ``votes[i]`` occurs ``counts[i]`` times. Patterns with at least two bad votes are
    initialised as bad.
    """
    p_good = (np.count_nonzero(votes == BAD, axis=1) < 2).astype(float)
    for _ in range(_EM_ITERATIONS):
        class_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
        correct_votes = np.column_stack(
            [class_counts[:, 0] @ (votes == BAD), class_counts[:, 1] @ (votes == GOOD)]
        )
        total_votes = (votes != ABSTAIN).T @ class_counts
        accuracies = (correct_votes + _PRIOR_PSEUDO_COUNT * _PRIOR_ACCURACIES) / (
            total_votes + _PRIOR_PSEUDO_COUNT
        )
        model = LabelModel(
            (class_counts[:, 1].sum() + 2) / (counts.sum() + 3), accuracies
        )
        prev_p_good = p_good
        p_good = model.posteriors(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            break
    return model


def _compute_votes(batch: pa.RecordBatch) -> dict:
    texts = TextBatch(batch["text"])
    return {"votes": _pack_votes(texts.votes()[texts.words.counts > 0])}


def _build_training_examples(batch: pa.RecordBatch, num_features: int) -> dict:
    texts = TextBatch(batch["text"])
    buckets, values, offsets = texts.features(num_features)
    return {
        "draw": batch["draw"],
        "votes": _pack_votes(texts.votes()),
        "buckets": pack_binary_column(buckets, offsets),
        "values": pack_binary_column(values, offsets),
    }


def _pack_votes(votes: np.ndarray) -> pa.Array:
    return pack_binary_column(
        votes.ravel(), np.arange(len(votes) + 1) * len(LABELLING_FUNCTIONS)
    )


def _unpack_votes(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_column(column)[0].reshape(-1, len(LABELLING_FUNCTIONS))


def _fit_scorer(
    examples: pa.Table, label_model: LabelModel, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to the posteriors with AdaGrad. The bias is the prior log odds."""
    targets = label_model.posteriors(_unpack_votes(examples["votes"]))
    buckets, offsets = unpack_column(examples["buckets"], np.int32)
    values = unpack_column(examples["values"], np.float32)[0]
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    weights = np.zeros(num_features)
    squared_grad_sum = np.full(num_features, 1e-4)
    for batch_start in islice(cycle(range(0, len(targets), _STEP_DOCUMENTS)), _STEPS):
        batch_offsets = offsets[batch_start : batch_start + _STEP_DOCUMENTS + 1]
        batch_slice = slice(batch_offsets[0], batch_offsets[-1])
        margins = _compute_margins(
            weights,
            buckets[batch_slice],
            values[batch_slice],
            batch_offsets - batch_offsets[0],
        )
        errors = (
            _sigmoid(margins + bias)
            - targets[batch_start : batch_start + _STEP_DOCUMENTS]
        )
        grad_terms = np.repeat(errors, np.diff(batch_offsets)) * values[batch_slice]
        gradient = (
            np.bincount(buckets[batch_slice], grad_terms, num_features)
            / _STEP_DOCUMENTS
            + _DECAY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return weights, bias


def _compute_margins(weights, buckets, values, offsets) -> np.ndarray:
    return sum_segments(weights[buckets] * values, offsets, np.float64)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)

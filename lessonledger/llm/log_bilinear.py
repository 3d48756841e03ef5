"""NumPy implementation of a log-bilinear language model over a fixed set of symbols.

Each context embedding is multiplied by a position-specific matrix, and the results are summed into
a predicted embedding. A symbol's score is the dot product of that prediction and its output
embedding (Mnih and Hinton, 2007). Scores are relative to symbol frequencies, so an untrained
network equals the unigram model. Training uses noise-contrastive estimation (NCE) with unigram
noise (Mnih and Teh, 2012), which avoids normalisation. Scoring normalises exactly with a two-level
hierarchical softmax: first over classes, then over the symbols within a class.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lessonledger.llm.arrays import find_run_offsets

_NOISE_SAMPLES = 16
# Mini-batch size, and the number of examples that share one set of noise samples.
_STEP_TOKENS, _TOKENS_PER_DRAW = 4096, 64
_SCORING_BATCH_SIZE = 1024
_STEP_SIZE, _MIXER_STEP_SIZE = 0.15, 0.02


class ModelShape(NamedTuple):
    """Dimensions of a network with ``classes * class_size`` symbols."""

    context: int = 3
    dimensions: int = 16
    classes: int = 64
    class_size: int = 64

    @property
    def symbols(self) -> int:
        """The number of distinct symbols in the network."""
        return self.classes * self.class_size


class LogBilinearModel:
    """A log-bilinear model with unigram priors. All parameters are in one ``weights`` vector."""

    def __init__(
        self,
        shape: ModelShape,
        frequencies: np.ndarray,
        weights: np.ndarray | None = None,
    ):
        self.shape, self.frequencies = shape, frequencies
        class_frequencies = frequencies.reshape(shape.classes, -1).sum(axis=1)
        self._noise = [np.cumsum(class_frequencies), np.cumsum(frequencies)]
        self._priors = [
            np.log(p + 1e-300).astype(np.float32)
            for p in (class_frequencies, frequencies)
        ]
        self._rows = np.cumsum(
            [
                shape.symbols,
                shape.context * shape.dimensions,
                shape.classes,
                shape.symbols,
            ]
        )
        if weights is None:
            weights = np.zeros(self._rows[-1] * shape.dimensions, np.float32)
            input_embeddings, projection, _, _ = self._tables(weights)
            input_embeddings[:] = np.random.default_rng(0).normal(
                0, 0.1, input_embeddings.shape
            )
            projection[:] = (
                np.tile(np.eye(shape.dimensions), (shape.context, 1))
                / shape.context**0.5
            )
        self.weights = weights.astype(np.float32)
        self._squares = np.ones_like(self.weights)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its row of ``contexts``."""
        _, _, class_embeddings, symbol_embeddings = self._tables(self.weights)
        class_ids, member_ids = np.divmod(symbols, self.shape.class_size)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        log_probs = np.empty(len(symbols))
        for start, end in pairwise(find_run_offsets(class_ids[order])):
            first_symbol = class_ids[order[start]] * self.shape.class_size
            class_slice = slice(first_symbol, first_symbol + self.shape.class_size)
            for batch_start in range(start, end, _SCORING_BATCH_SIZE):
                batch_indices = order[
                    batch_start : min(batch_start + _SCORING_BATCH_SIZE, end)
                ]
                predicted = self._predict(contexts[batch_indices])[1].T
                class_logits = class_embeddings @ predicted + self._priors[0][:, None]
                symbol_logits = (
                    symbol_embeddings[class_slice] @ predicted
                    + self._priors[1][class_slice, None]
                )
                log_probs[batch_indices] = _gather_log_softmax(
                    class_logits, class_ids[batch_indices]
                )
                log_probs[batch_indices] += _gather_log_softmax(
                    symbol_logits, member_ids[batch_indices]
                )
        return log_probs

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the shuffled examples, updating the weights with AdaGrad."""
        learning_rates = np.full_like(self.weights, _STEP_SIZE)
        self._tables(learning_rates)[1][:] = _MIXER_STEP_SIZE
        num_draws = -(-len(symbols) // _TOKENS_PER_DRAW)
        order = np.resize(rng.permutation(len(symbols)), num_draws * _TOKENS_PER_DRAW)
        for batch_start in range(0, len(order), _STEP_TOKENS):
            batch_indices = order[batch_start : batch_start + _STEP_TOKENS]
            gradient = self._gradient(
                contexts.take(batch_indices, axis=0), symbols[batch_indices], rng
            )
            self._squares += gradient * gradient
            self.weights -= learning_rates * gradient / np.sqrt(self._squares)

    def _tables(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, class and symbol embeddings."""
        return np.split(vector.reshape(-1, self.shape.dimensions), self._rows[:-1])

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_embeddings, projection, _, _ = self._tables(self.weights)
        context_embeddings = input_embeddings.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = context_embeddings @ projection
        # Fix the first coordinate at 1 so the first entry of each output embedding is its bias.
        predicted[:, 0] = 1
        return context_embeddings, predicted

    def _gradient(self, contexts, symbols, rng: np.random.Generator) -> np.ndarray:
        """Compute the gradient of the NCE loss at both the class and symbol levels."""
        gradient = np.zeros_like(self.weights)
        _, projection, *output_embeddings = self._tables(self.weights)
        grad_inputs, grad_projection, *grad_outputs = self._tables(gradient)
        context_embeddings, predicted = self._predict(contexts)
        grouped = predicted.reshape(-1, _TOKENS_PER_DRAW, self.shape.dimensions)
        grad_predicted = np.zeros_like(predicted)
        levels = zip(
            output_embeddings,
            grad_outputs,
            (symbols // self.shape.class_size, symbols),
            self._noise,
        )
        for embeddings, grad_embeddings, target_ids, noise_cdf in levels:
            draws = rng.random((len(grouped), _NOISE_SAMPLES))
            noise_ids = noise_cdf.searchsorted(draws * noise_cdf[-1])
            target_embeddings = embeddings.take(target_ids, axis=0)
            noise_embeddings = embeddings.take(noise_ids, axis=0)
            target_errors = (
                _nce_probability(np.einsum("nd,nd->n", predicted, target_embeddings))[
                    :, None
                ]
                - 1
            )
            noise_errors = _nce_probability(grouped @ noise_embeddings.mT)
            grad_predicted += target_errors * target_embeddings
            grad_predicted += (noise_errors @ noise_embeddings).reshape(predicted.shape)
            _scatter_add_rows(grad_embeddings, target_ids, target_errors * predicted)
            _scatter_add_rows(grad_embeddings, noise_ids, noise_errors.mT @ grouped)
        grad_predicted[:, 0] = 0
        grad_projection[:] = context_embeddings.T @ grad_predicted
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ projection.T)
        return gradient


def _nce_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each scored symbol is a true target rather than noise."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(_NOISE_SAMPLES))))


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, summing duplicate rows. Flat indices are much faster."""
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _gather_log_softmax(logits: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each column at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[target_ids, np.arange(len(target_ids))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

"""Weak-supervision labelling functions for detecting prose, and features for training a scorer.

Each labelling function is noisy and abstains when it has no evidence. Their coverage overlaps, so
their accuracies can be estimated from how often they agree.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lessonledger.llm.arrays import unpack_column, mix64, find_run_offsets, sum_segments
from lessonledger.llm.words import WordBatch, compute_window_hashes

ABSTAIN, GOOD, BAD = range(3)

# Frequent function words of English, German, Spanish and French.
_STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los del se las por un para con no una su al
    le et les une du est qui dans pour pas au sur par avec
""".split()

_LOWER, _UPPER, _DIGIT, _PAUSE, _QUOTE, _SYMBOL, _SPACE = range(7)
_BYTE_KINDS = np.full(256, _LOWER, np.uint8)
for _kind, _members in {
    _SYMBOL: string.punctuation + "".join(map(chr, range(32))),
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _PAUSE: ".,;:!?",
    _QUOTE: "'\"()-",
    _SPACE: string.whitespace,
}.items():
    _BYTE_KINDS[list(_members.encode())] = _kind


class LabellingFunction(NamedTuple):
    """Votes good or bad when a metric is in that range; abstains on texts under ``min_words``."""

    measure: str
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_bytes", good=(0, 0.01), bad=(0.06, 1), min_words=1),
    LabellingFunction("capital_bytes", good=(0.002, 0.1), bad=(0.4, 1), min_words=3),
    LabellingFunction("lower_case_bytes", good=(0.9, 1), bad=(0, 0.65), min_words=10),
    LabellingFunction("plain_words", good=(0.95, 1), bad=(0, 0.7), min_words=3),
    LabellingFunction("stop_words", good=(0.12, 0.7), bad=(0, 0.05), min_words=20),
    LabellingFunction("pauses", good=(0.03, 0.4), bad=(0, 0.01), min_words=40),
    LabellingFunction("echoes", good=(0, 0.08), bad=(0.3, 1), min_words=5),
    LabellingFunction("commonest_word", good=(0, 0.2), bad=(0.3, 1), min_words=15),
    LabellingFunction("variety", good=(0.8, 1), bad=(0, 0.7), min_words=15),
    LabellingFunction("distinct_pairs", good=(0.6, 1), bad=(0, 0.25), min_words=15),
)


class TextBatch:
    """Precomputed word and byte attributes shared by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordBatch(pc.ascii_lower(texts))
        self._kinds = byte_kinds = _BYTE_KINDS[unpack_column(texts)[0]]
        self._hashes = hashes = words.hashes()
        self._text = words.per_word(np.arange(len(texts), dtype=np.uint64))
        self._lengths = words.ends - words.starts
        self._first = byte_kinds[words.starts]
        self._last = byte_kinds[words.ends - 1]
        self._next_to_last = np.where(
            self._lengths > 1, byte_kinds[words.ends - 2], _SPACE
        )
        self._echoes = np.zeros(len(words), np.uint8)
        for lag in (1, 2):
            is_repeat = (hashes[lag:] == hashes[:-lag]) & (
                self._text[lag:] == self._text[:-lag]
            )
            self._echoes[lag:] += is_repeat * np.uint8(lag)

    def votes(self) -> np.ndarray:
        """Return the label matrix: one row per text, one column per ``LABELLING_FUNCTIONS`` entry."""
        metrics = self._measures()
        votes = np.full(
            (len(self.words.counts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.uint8
        )
        for column, labeller in enumerate(LABELLING_FUNCTIONS):
            metric = metrics[labeller.measure]
            has_min_words = self.words.counts >= labeller.min_words
            for vote, (low, high) in ((GOOD, labeller.good), (BAD, labeller.bad)):
                votes[has_min_words & (low <= metric) & (metric <= high), column] = vote
        return votes

    def features(self, num_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return square-root word and word-shape frequencies as CSR ``(buckets, values, offsets)``.

        A word's shape encodes the classes of its first and last two bytes, its length, and whether
        it repeats either of the previous two words. Words hash into the first half of the buckets
        and shapes into the second.
        """
        shapes = np.minimum(self._lengths, 12) // 3
        for attribute in (self._first, self._next_to_last, self._last, self._echoes):
            shapes = shapes * 8 + attribute
        half = num_features // 2
        row_starts = self._text * num_features
        flat_indices = np.concatenate(
            [row_starts + self._hashes % half, row_starts + half + mix64(shapes) % half]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, buckets = np.divmod(flat_indices.view(np.int64), num_features)
        values = np.sqrt(counts / self.words.counts[text_indices], dtype=np.float32)
        offsets = np.searchsorted(text_indices, np.arange(len(self.words.offsets)))
        return buckets.astype(np.int32), values, offsets

    def _measures(self) -> dict[str, np.ndarray]:
        words = self.words
        n_words = np.maximum(words.counts, 1)
        n_bytes = np.maximum(sum_segments(self._lengths, words.offsets), 1)
        has_valid_suffix = (self._last <= _QUOTE) & (self._next_to_last <= _DIGIT)
        has_plain_ending = (self._last <= _DIGIT) | has_valid_suffix
        byte_kind_by_metric = {
            "symbol_bytes": _SYMBOL,
            "capital_bytes": _UPPER,
            "lower_case_bytes": _LOWER,
        }
        word_mask_by_metric = {
            "plain_words": has_plain_ending & (self._first != _SYMBOL),
            "stop_words": self._is_stop_word(),
            "pauses": self._last == _PAUSE,
            "echoes": self._echoes > 0,
        }
        metrics = {}
        for name, mask in word_mask_by_metric.items():
            metrics[name] = sum_segments(mask, words.offsets) / n_words
        for name, kind in byte_kind_by_metric.items():
            metrics[name] = (
                sum_segments(self._kinds == kind, words.byte_offsets) / n_bytes
            )
        bigram_starts = words.window_starts(2)
        distinct_words, top_word_counts = self._tally(self._text, self._hashes)
        distinct_bigrams, _ = self._tally(
            self._text[bigram_starts],
            compute_window_hashes(self._hashes, 2)[bigram_starts],
        )
        return metrics | {
            "commonest_word": top_word_counts / n_words,
            # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
            "variety": np.log1p(distinct_words) / np.log1p(n_words),
            "distinct_pairs": distinct_bigrams / n_words,
        }

    def _is_stop_word(self) -> np.ndarray:
        stop_word_hashes = pa.array(WordBatch(pa.array(_STOP_WORDS)).hashes())
        return pc.is_in(pa.array(self._hashes), stop_word_hashes).to_numpy(
            zero_copy_only=False
        )

    def _tally(
        self, text_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct hash count and the count of its most frequent hash."""
        keys = np.sort(text_indices << 40 | hashes >> 24)
        run_offsets = find_run_offsets(keys)
        run_text_indices = (keys[run_offsets[:-1]] >> 40).view(np.int64)
        max_counts = np.zeros(len(self.words.counts), np.int64)
        np.maximum.at(max_counts, run_text_indices, np.diff(run_offsets))
        return np.bincount(run_text_indices, minlength=len(max_counts)), max_counts

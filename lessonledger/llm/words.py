"""Vectorised word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from lessonledger.llm.arrays import (
    unpack_column,
    mix64,
    lengths_to_offsets,
    pack_binary_column,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
# The odd integer nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class WordBatch:
    """Whitespace-delimited words, indexed across a batch of texts. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``byte_offsets[t]`` and
    contains ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_offsets = unpack_column(texts)
        self.inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[:-1] & self.inside[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(text_values, self.counts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return pack_binary_column(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word window that fits within a single text."""
        window_ends = np.arange(width, len(self) + width)
        return np.flatnonzero(window_ends <= self.per_word(self.offsets[1:]))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word to 64 bits in 8-byte chunks. Different seeds give independent hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(np.arange(_LONG_WORD_BYTES + 1) + (seed << 32)).take(
            lengths, mode="clip"
        )
        hashes = mix64(
            hashes ^ (chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self.data[self.starts[word_index] : self.ends[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, indexed by its first word.

    The window size doubles on each pass, capped at ``width``.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes

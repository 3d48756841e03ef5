r"""Split text into pre-tokens, the spans within which BPE merges are applied.

The result matches the standard byte-level BPE regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends on only a few neighbouring characters, so all boundaries in a batch are found
with vectorised operations. This is many times faster than regex matching and takes linear time
even on long runs of letters or spaces.
"""

import sys

import numpy as np
import tiktoken

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def get_character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other.

    Each Unicode version adds letters, so the classes are derived from tiktoken's own regex engine.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_encoding_kwargs = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(pattern, pat_str=pattern, **byte_encoding_kwargs)
        char_classes[_decode_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return char_classes


def pretoken_starts(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token in UTF-8 texts delimited by ``offsets``."""
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before other text. A plain space prefixes that text.
    is_whitespace = byte_classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = char_classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    byte_classes[non_ascii] = char_classes[
        _decode_code_points(data[non_ascii].tobytes())
    ][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return byte_classes


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")

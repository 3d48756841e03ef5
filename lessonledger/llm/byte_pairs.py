"""Byte-level BPE vocabulary with batched merging of pre-tokens.

Within a pre-token, the adjacent pair whose concatenated bytes have the lowest rank is merged first,
with ties going to the leftmost pair, until no pair forms a token. A token's rank is its id.
"""

import base64
import hashlib
import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from lessonledger.llm.arrays import (
    unpack_column,
    lengths_to_offsets,
    pack_binary_column,
    sum_segments,
)
from lessonledger.llm.pretokens import get_character_classes, pretoken_starts

ID_TYPE = np.dtype("<u4")

_NO_TOKEN = np.iinfo(np.int32).max
_LONG_PIECE_BYTES = 48
# Bytes that map to their own code point in a JSON vocabulary. The rest map to U+0100 and up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeVocabulary:
    """BPE tokens indexed by rank.

    The vocabulary is serialized with each task and takes a few megabytes regardless of corpus size.
    """

    def __init__(self, name: str, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = {
            ranks[token[:split]] * len(tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        digest = hashlib.sha256(b" ".join(map(base64.b64encode, tokens))).hexdigest()
        self.version = f"{name}@{digest[:12]}"
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN], np.int32)
        self._kinds = get_character_classes()

    def pretoken_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a byte mask of pre-token starts for the texts delimited by ``offsets``."""
        return pretoken_starts(data, offsets, self._kinds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = unpack_column(texts)
        return self.encode_pieces(data, offsets, self.pretoken_starts(data, offsets))

    def encode_pieces(self, data, offsets, start_mask) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenized texts like :meth:`encode`, merging each distinct piece only once."""
        piece_offsets = np.append(np.flatnonzero(start_mask), len(data))
        pieces = pack_binary_column(data, piece_offsets).dictionary_encode()
        ids, id_offsets = unpack_column(
            self._merge(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids delimited by ``offsets`` into bytes."""
        data, token_offsets = unpack_column(self._tokens.take(ids))
        return pack_binary_column(data, token_offsets[offsets])

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self._tokens) + right
        return self._merged[self._pairs.get_indexer(pair_keys)]

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each piece.

        Pieces with the same number of parts form a matrix. Each iteration merges one pair per row,
        then stacks those rows with the pieces that were one byte shorter.
        """
        data, offsets = unpack_column(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        initial_ranks = self._joined(ids[:-1], ids[1:])
        result = np.full(len(ids), _NO_TOKEN, np.int32)
        for piece_idx in np.flatnonzero(lengths > _LONG_PIECE_BYTES):
            piece_slice = slice(offsets[piece_idx], offsets[piece_idx + 1])
            result[piece_slice] = self._merge_long(ids[piece_slice])

        starts = np.empty(0, np.int64)
        parts = ranks = np.empty(0, np.int32)
        for width in range(min(lengths.max(initial=0), _LONG_PIECE_BYTES), 0, -1):
            new_starts = offsets[:-1][lengths == width]
            byte_indices = new_starts[:, None] + np.arange(width)
            starts = np.append(starts, new_starts)
            parts = np.append(parts, ids[byte_indices]).reshape(-1, width)
            new_ranks = np.full(byte_indices.shape, _NO_TOKEN, np.int32)
            new_ranks[:, :-1] = initial_ranks[byte_indices[:, :-1]]
            ranks = np.append(ranks, new_ranks).reshape(-1, width)

            best_col = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), best_col] == _NO_TOKEN
            result[starts[done, None] + np.arange(width)] = parts[done]
            starts, best_col = starts[~done], best_col[~done]
            merge_pos = np.flatnonzero(~done) * width + best_col
            parts, ranks = parts.ravel(), ranks.ravel()
            parts[merge_pos], ranks[merge_pos] = ranks[merge_pos], _NO_TOKEN
            pos_with_prev = merge_pos[best_col > 0]
            pos_with_next = merge_pos[best_col < width - 2]
            ranks[pos_with_prev - 1] = self._joined(
                parts[pos_with_prev - 1], parts[pos_with_prev]
            )
            ranks[pos_with_next] = self._joined(
                parts[pos_with_next], parts[pos_with_next + 2]
            )
            keep_mask = np.repeat(~done, width)
            keep_mask[merge_pos + 1] = False
            parts, ranks = parts[keep_mask], ranks[keep_mask]

        is_token = result != _NO_TOKEN
        return pack_binary_column(
            result[is_token].astype(ID_TYPE),
            lengths_to_offsets(sum_segments(is_token, offsets)),
        )

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge one long piece using a heap, since the matrix approach would take quadratic time.

        Tokens keep their positions, and slots freed by a merge hold ``_NO_TOKEN``.
        """
        parts = [*ids.tolist(), _NO_TOKEN]
        length = len(ids)
        ranks = [*self._joined(ids[:-1], ids[1:]).tolist(), _NO_TOKEN]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_TOKEN
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[right] = rank, _NO_TOKEN, _NO_TOKEN
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (pos, prev_pos[pos]) if pos else (pos,):
                pair_key = parts[left] * len(self._tokens) + parts[next_pos[left]]
                ranks[left] = _NO_TOKEN
                if next_pos[left] < length and pair_key in self._pairs:
                    ranks[left] = int(self._merged[self._pairs.get_loc(pair_key)])
                    heapq.heappush(heap, (ranks[left], left))
        return parts[:length]


def read_vocabulary(file_name: str, folder: str | None = None) -> BpeVocabulary:
    """Read a ``.tiktoken`` rank file, or the ``.json`` of a byte-level BPE tokenizer.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Special tokens are not
    loaded, so any that appear in the input are encoded as ordinary text.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"]) / file_name
    if path.suffix == ".json":
        ranks = _parse_json_ranks(json.loads(path.read_bytes()))
    else:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return BpeVocabulary(path.stem, sorted(ranks, key=ranks.get))


def _parse_json_ranks(tokenizer: dict) -> dict[bytes, int]:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        model["type"] != "BPE"
        or tokenizer["normalizer"]
        or not required_config.items() <= pre_tokenizer.items()
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    vocab_items = model["vocab"].items()
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocab_items
    }

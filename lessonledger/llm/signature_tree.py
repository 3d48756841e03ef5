"""Similarity search over a bounded batch of sets by dual-tree traversal of signature trees.

Each leaf stores one set's token bitmap and size. Each internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. The number of bits two nodes share is an upper
bound on the overlap of any two sets below them, so node pairs with too few shared bits are pruned
along with their subtrees. Every potentially shared token has its own bit, so the bound is exact at
the leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_MAX_WORDS_PER_BATCH = 1 << 19


class _Level(NamedTuple):
    """The nodes at one tree depth. ``most_bits`` is the maximum popcount among a node's leaves."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


def find_similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    is_left: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices and overlaps of set pairs with Jaccard similarity of at least ``threshold``.

    Set ``i`` has ``sizes[i]`` members, of which only ``tokens[offsets[i]:offsets[i + 1]]`` can occur
    in another set. If the ``is_left`` mask is given, only sets on opposite sides are paired.
    """
    bitmaps = _build_bitmaps(tokens, offsets)
    popcounts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    order = np.lexsort((popcounts, sizes))
    left, right = (
        (order, order)
        if is_left is None
        else (order[is_left[order]], order[~is_left[order]])
    )
    trees = [
        [
            _Level(bitmaps[idx], sizes[idx], sizes[idx], popcounts[idx])
            for idx in (left, right)
        ]
    ]
    while any(len(level.bitmaps) > 1 for level in trees[-1]):
        trees.append([level.parents() for level in trees[-1]])

    batch_size = max(1, _MAX_WORDS_PER_BATCH // bitmaps.shape[1])
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(trees) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        overlap, can_match = _compute_overlap_bounds(
            *trees[height], left_nodes, right_nodes, threshold
        )
        if is_left is None:
            can_match &= (
                left_nodes <= right_nodes if height else left_nodes < right_nodes
            )
        left_nodes = left_nodes[can_match]
        right_nodes = right_nodes[can_match]
        if not height:
            yield left[left_nodes], right[right_nodes], overlap[can_match]
            continue
        left_nodes = (left_nodes[:, None] * _FAN_OUT + left_child).ravel()
        right_nodes = (right_nodes[:, None] * _FAN_OUT + right_child).ravel()
        n_left, n_right = (len(level.bitmaps) for level in trees[height - 1])
        in_bounds = (left_nodes < n_left) & (right_nodes < n_right)
        left_nodes = left_nodes[in_bounds]
        right_nodes = right_nodes[in_bounds]
        for start in range(0, len(left_nodes), batch_size):
            batch = slice(start, start + batch_size)
            stack.append((height - 1, left_nodes[batch], right_nodes[batch]))


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, with one bit per token that occurs in multiple sets."""
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    keep_mask = is_shared[token_indices]
    bit_indices = (np.cumsum(is_shared) - 1)[token_indices[keep_mask]]
    set_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[keep_mask]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * width + bit_indices // 64,
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def _compute_overlap_bounds(
    left: _Level, right: _Level, left_nodes, right_nodes, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each node pair's overlap upper bound and whether that and the sizes allow a match."""
    numerator, denominator = threshold.as_integer_ratio()
    shared_bits = np.bitwise_count(
        left.bitmaps[left_nodes] & right.bitmaps[right_nodes]
    ).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(
        shared_bits,
        np.minimum(left.most_bits[left_nodes], right.most_bits[right_nodes]),
    )
    left_min_size = left.smallest[left_nodes]
    right_min_size = right.smallest[right_nodes]
    return overlap, (
        (
            denominator * overlap
            >= numerator * (left_min_size + right_min_size - overlap)
        )
        & (denominator * left.largest[left_nodes] >= numerator * right_min_size)
        & (denominator * right.largest[right_nodes] >= numerator * left_min_size)
    )

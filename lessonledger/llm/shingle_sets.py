"""Per-document shingle sets, pruned to what a similarity join needs.

A count-min sketch identifies shingles unique to one document. These count toward set size but never
toward an overlap, so a document with too many of them cannot match any other. The remaining sets
use prefix filtering: two similar sets must share a token in their *prefixes*, their few rarest
tokens (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Any globally
consistent token order is correct, so the sketch's approximate frequencies are sufficient.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lessonledger.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    pack_binary_column,
    find_run_offsets,
    sum_segments,
)
from lessonledger.llm.blocks import partition_into_blocks, drop_null_ids
from lessonledger.llm.count_min import CountMinSketch, estimate_counts
from lessonledger.llm.words import WordBatch, compute_window_hashes


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's shingle set ``size``, plus set details for match candidates.

    The details are the set's ``digest``, its potentially shared ``tokens``, the subset of those in
    its ``prefix``, and its ``centrality``: how closely it matches the corpus's frequent tokens.
    """
    blocks = partition_into_blocks(drop_null_ids(docs), block_bytes)
    sketch = CountMinSketch(blocks.count, block_bytes)
    return blocks.map_with(
        estimate_counts(blocks, sketch, lambda docs: _shingle_block(docs, width)[1]),
        lambda docs, estimates: _summarize_sets(
            docs, estimates, sketch, width, threshold
        ),
        "doc_id bigint, size bigint, centrality double, digest binary, prefix array<bigint>, "
        "tokens binary",
    )


def _shingle_block(
    docs: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct ids, their concatenated sorted shingle sets, and the set offsets."""
    words = WordBatch(pc.ascii_lower(docs["text"]))
    hashes = words.hashes()
    shingles = compute_window_hashes(hashes, width)
    row_shingles = [
        (
            shingles[start : end - width + 1]
            if end - start >= width
            else compute_window_hashes(hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    doc_ids = docs["doc_id"].to_numpy()
    doc_offsets = find_run_offsets(doc_ids)
    multisets = (
        np.sort(np.concatenate(row_shingles[start:end]))
        for start, end in pairwise(doc_offsets.tolist())
    )
    sets = [multiset[is_run_start(multiset)] for multiset in multisets]
    return (
        doc_ids[doc_offsets[:-1]],
        np.concatenate(sets),
        lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
    )


def _summarize_sets(
    docs: pa.Table,
    estimates: pa.Table,
    sketch: CountMinSketch,
    width: int,
    threshold: Fraction,
) -> pa.Table:
    doc_ids, tokens, offsets = _shingle_block(docs, width)
    levels = sketch.levels(tokens, estimates)
    sizes = np.diff(offsets)
    n_shared = sum_segments(levels > 0, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (n_shared >= min_overlap)
    digests = [None] * len(doc_ids)
    prefixes = [None] * len(doc_ids)
    for i in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[i], offsets[i + 1])
        digests[i] = hashlib.blake2b(tokens[doc_slice], digest_size=16).digest()
        rarest_first = tokens[doc_slice][
            np.argsort(levels[doc_slice], kind="stable")
        ].view(np.int64)
        prefixes[i] = rarest_first[
            sizes[i] - n_shared[i] : sizes[i] - min_overlap[i] + 1
        ]
    emit_mask = (levels > 0) & np.repeat(is_candidate, sizes)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            # Like cosine similarity, this penalizes both missing common tokens and extra rare ones.
            "centrality": sum_segments(levels, offsets) / np.sqrt(np.maximum(sizes, 1)),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pack_binary_column(
                tokens[emit_mask], lengths_to_offsets(n_shared * is_candidate)
            ),
        }
    )

"""Remove long duplicate passages using a sparse suffix array.

Only suffixes that start at a minimiser are sampled (Grabowski and Raniszewski, "Sampling the
Suffix Array with Minimizers", 2015). A *seed* is half the minimum passage length, and each window
of that passage length selects the seed with the smallest hash. Identical windows select the same
offset, so every duplicate contains the start of a sampled suffix in both documents, even though
only about one position in 13 is sampled.

1. Count the sampled suffixes by seed. A suffix with a unique seed cannot match any other.
2. Bucket the rest by seed, sort them, and compare neighbours to extend each match to the right;
   then do the same with the preceding words to extend it to the left.
3. Remove matches that reach the minimum length. Overlapping matches merge into a single span.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct
from pyspark.sql.types import StructType

from lessonledger.llm.arrays import (
    span_coverage_mask,
    unpack_column,
    lengths_to_offsets,
    is_run_start,
    has_lower_ranked_duplicate,
    pack_binary_column,
    find_run_offsets,
    sum_segments,
)
from lessonledger.llm.blocks import (
    BLOCK_BYTES,
    get_block_id,
    group_by_index,
    partition_into_blocks,
    drop_null_ids,
)
from lessonledger.llm.words import WordBatch, compute_window_hashes

# ``twin`` is the row's index among the rows that share its ``doc_id``.
_SUFFIXES_SCHEMA = (
    "doc_id bigint, twin int, position int, least_left int, most_left int, seed bigint, "
    "check bigint, context binary"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, text string"
)


class _MatchConfig(NamedTuple):
    """Settings that define a duplicate passage."""

    width: int
    within_documents: bool

    @property
    def reach(self) -> int:
        """The number of words in a window that fall outside its seed."""
        return self.width // 2

    def ranks(self, doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Rank occurrences for deduplication; the lowest-ranked copies of a passage are kept."""
        return (
            np.argsort(np.lexsort((positions, doc_ids)))
            if self.within_documents
            else doc_ids
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    within_documents: bool = False,
    carry: Sequence[str] = (),
    crowd: int = 1000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, spans, text)``.

    Every passage of at least ``min_words`` words that also occurs in a document with a smaller id
    is removed, along with its trailing whitespace. ``within_documents`` also removes passages that
    occur earlier in the same document. ``spans`` lists the removals as half-open ranges of word
    indices, and the columns named in ``carry`` are passed through. Seeds that occur more than
    ``crowd`` times are hot keys and are spread over many buckets, which does not affect the result.

    Texts without duplicates, including null and empty ones, are returned unchanged; long texts are
    never truncated. Rows that share an id each produce an output row and count as one document.
    Rows with a null id are dropped, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    config = _MatchConfig(min_words, within_documents)
    passthrough_cols = [struct(*carry).alias("carried")] if carry else []
    blocks = partition_into_blocks(drop_null_ids(docs), block_bytes, passthrough_cols)
    seed_counts = blocks.map(
        lambda docs: _count_seeds(docs, config), "block bigint, seed bigint, n int"
    )
    shared_seeds = seed_counts.withColumn(
        "n", F.sum("n").over(Window.partitionBy("seed"))
    ).filter("n > 1")
    suffixes = blocks.map_with(
        shared_seeds.select("block", "seed", (col("n") > crowd).alias("crowded")),
        lambda docs, seeds: _extract_candidate_suffixes(docs, seeds, config),
        _SUFFIXES_SCHEMA,
    )
    bucket = coalesce(pmod("seed", lit(blocks.count)), blocks.block_of("doc_id"))
    matches = group_by_index(
        suffixes.withColumn("bucket", bucket), "bucket"
    ).applyInArrow(
        lambda rows: _find_duplicate_spans(rows, config),
        "doc_id bigint, start int, end int, twin int",
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    if carry:
        schema.add("carried", blocks.rows.schema["carried"].dataType)
    result = blocks.map_with(
        matches.withColumn("block", blocks.block_of("doc_id")),
        _remove_duplicate_spans,
        schema,
    )
    return result.select(*result.columns[:-1], "carried.*") if carry else result


def _find_minimisers(
    words: WordBatch, hashes: np.ndarray, config: _MatchConfig
) -> tuple[np.ndarray, ...]:
    """Return each window's start and its minimiser's position and hash (leftmost on ties)."""
    seeds = compute_window_hashes(hashes, config.width - config.reach).view(np.int64)
    min_hashes = seeds
    positions = np.arange(len(seeds), dtype=np.int32)
    n_covered = 1
    while n_covered <= config.reach:
        step = min(n_covered, config.reach + 1 - n_covered)
        positions = np.where(
            min_hashes[step:] < min_hashes[:-step], positions[step:], positions[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        n_covered += step
    starts = words.window_starts(config.width)
    return starts, positions[starts], min_hashes[starts]


def _count_seeds(docs: pa.Table, config: _MatchConfig) -> pa.Table:
    words = WordBatch(docs["text"])
    _, positions, seeds = _find_minimisers(words, words.hashes(), config)
    seeds, counts = np.unique(seeds[is_run_start(positions)], return_counts=True)
    block_ids = np.full(len(seeds), get_block_id(docs))
    return pa.table({"block": block_ids, "seed": seeds, "n": counts.astype(np.int32)})


def _extract_candidate_suffixes(
    docs: pa.Table, shared_seeds: pa.Table, config: _MatchConfig
) -> pa.Table:
    """Return the block's sampled suffixes that have a shared seed, with left and right context.

    A suffix represents the windows that start ``least_left`` to ``most_left`` words before it.
    Windows that occur earlier in the same block are known duplicates and are emitted without a
    seed. Windows with a hot seed need no context. In both cases, overlapping windows guaranteed to
    have the same outcome are merged into one row, so a long run of one word cannot skew a bucket.
    """
    words = WordBatch(docs["text"])
    hashes = words.hashes()
    starts, positions, seeds = _find_minimisers(words, hashes, config)
    runs = find_run_offsets(positions)
    seed_indices = (
        pc.index_in(seeds[runs[:-1]], shared_seeds["seed"]).fill_null(-1).to_numpy()
    )
    seed_indices = np.repeat(seed_indices, np.diff(runs))
    starts, positions, seeds, seed_indices = (
        values[seed_indices >= 0] for values in (starts, positions, seeds, seed_indices)
    )
    # To reduce skew, replace hot seeds with the full window hash, which varies with the context.
    is_hot = shared_seeds["crowded"].to_numpy()[seed_indices]
    window_hashes = compute_window_hashes(hashes, config.width).view(np.int64)
    positions[is_hot], seeds[is_hot] = starts[is_hot], window_hashes[starts[is_hot]]

    runs = find_run_offsets(positions, is_hot)
    last_starts = starts[runs[1:] - 1]
    first_starts, positions, seeds, is_hot = (
        values[runs[:-1]] for values in (starts, positions, seeds, is_hot)
    )
    secondary_hashes = words.hashes(seed=1)
    window_checks, seed_checks = (
        compute_window_hashes(secondary_hashes, n)
        for n in (config.width, config.width - config.reach)
    )
    checks = np.where(is_hot, window_checks[first_starts], seed_checks[positions]).view(
        np.int64
    )
    doc_ids = docs["doc_id"].to_numpy()
    text_indices = words.text_of(positions)
    is_local_duplicate = has_lower_ranked_duplicate(
        config.ranks(doc_ids[text_indices], positions),
        window_hashes[first_starts],
        window_checks[last_starts],
        last_starts - first_starts,
    )

    needs_context = ~is_local_duplicate & ~is_hot
    n_left = positions - first_starts
    n_right = config.reach - (positions - last_starts)
    context = _extract_contexts(
        hashes,
        positions[needs_context],
        n_left[needs_context],
        n_right[needs_context],
        config,
    )
    suffixes = _locate_suffixes(
        words,
        doc_ids,
        first_starts[needs_context],
        last_starts[needs_context],
        positions[needs_context],
    ) | {
        "seed": seeds[needs_context],
        "check": checks[needs_context],
        "context": pack_binary_column(
            context.ravel(), np.arange(len(context) + 1) * 2 * config.reach
        ),
    }

    def merge_windows(
        mask: np.ndarray, **key_cols: np.ndarray
    ) -> dict[str, np.ndarray]:
        rows = np.flatnonzero(mask)
        rows = rows[np.lexsort([rows, *(values[rows] for values in key_cols.values())])]
        span_ids = np.cumsum(
            first_starts[rows] > np.roll(last_starts[rows], 1) + config.width
        )
        runs = find_run_offsets(
            span_ids,
            text_indices[rows],
            *(values[rows] for values in key_cols.values()),
        )
        first_rows = rows[runs[:-1]]
        last_rows = rows[runs[1:] - 1]
        locations = _locate_suffixes(
            words,
            doc_ids,
            first_starts[first_rows],
            last_starts[last_rows],
            last_starts[last_rows],
        )
        return locations | {
            name: values[first_rows] for name, values in key_cols.items()
        }

    suffix_groups = (
        suffixes,
        merge_windows(~is_local_duplicate & is_hot, seed=seeds, check=checks),
        merge_windows(is_local_duplicate),
    )
    return pa.concat_tables(map(pa.table, suffix_groups), promote_options="default")


def _locate_suffixes(
    words: WordBatch, doc_ids, first_starts, last_starts, positions
) -> dict[str, np.ndarray]:
    """Return document-relative locations of the suffixes representing the given window ranges."""
    text_indices = words.text_of(positions)
    int_columns = {
        "twin": text_indices - np.searchsorted(doc_ids, doc_ids[text_indices]),
        "position": positions - words.offsets[text_indices],
        "least_left": positions - last_starts,
        "most_left": positions - first_starts,
    }
    return {"doc_id": doc_ids[text_indices]} | {
        name: values.astype(np.int32) for name, values in int_columns.items()
    }


def _extract_contexts(
    hashes, positions, n_left, n_right, config: _MatchConfig
) -> np.ndarray:
    """Return word hashes before each seed (nearest first), then after it; unused slots are 0."""
    padded = np.pad(hashes.astype(np.uint32), (config.reach, config.width))
    windows = sliding_window_view(padded, config.reach)
    distance = np.arange(config.reach)
    left = windows[positions, ::-1] * (distance < n_left[:, None])
    right = windows[positions + config.width] * (distance < n_right[:, None])
    return np.hstack([left, right])


def _find_duplicate_spans(suffixes: pa.Table, config: _MatchConfig) -> pa.Table:
    """Find the span around each suffix that matches an earlier one for at least a full window."""
    doc_ids, positions, min_left, max_left = (
        suffixes[name].to_numpy()
        for name in ("doc_id", "position", "least_left", "most_left")
    )
    seeds, checks = (
        suffixes[name].fill_null(0).to_numpy() for name in ("seed", "check")
    )
    context, offsets = unpack_column(suffixes["context"], np.uint32)
    ranks = config.ranks(doc_ids, positions)
    is_local_duplicate = suffixes["seed"].is_null().to_numpy()
    is_hot = ~is_local_duplicate & (np.diff(offsets) == 0)
    is_duplicate = is_local_duplicate.copy()
    is_duplicate[is_hot] = has_lower_ranked_duplicate(
        ranks[is_hot], seeds[is_hot], checks[is_hot]
    )
    min_match_left = np.where(is_duplicate, min_left, config.width)
    max_match_left = np.where(is_duplicate, max_left, -1)

    rows = np.flatnonzero(np.diff(offsets))
    seed_keys = np.column_stack([seeds[rows], checks[rows]]).view(np.uint32)
    left_context, right_context = np.hsplit(context.reshape(-1, 2 * config.reach), 2)
    left_index = _SuffixArray(seed_keys, left_context)
    right_index = _SuffixArray(seed_keys, right_context)
    min_left = min_left[rows]
    max_left = max_left[rows]
    for n_left in range(config.reach + 1):
        candidates = np.flatnonzero((min_left <= n_left) & (n_left <= max_left))
        group_ids = left_index.groups(candidates, n_left) * len(
            rows
        ) + right_index.groups(candidates, config.reach - n_left)
        duplicate_rows = rows[
            candidates[has_lower_ranked_duplicate(ranks[rows[candidates]], group_ids)]
        ]
        min_match_left[duplicate_rows], max_match_left[duplicate_rows] = (
            np.minimum(min_match_left[duplicate_rows], n_left),
            n_left,
        )

    spans = {
        "start": positions - max_match_left,
        "end": positions - min_match_left + config.width,
    }
    return pa.table({"doc_id": doc_ids, **spans, "twin": suffixes["twin"]}).filter(
        max_match_left >= 0
    )


class _SuffixArray:
    """Suffixes sorted by seed and context, with a longest common prefix (LCP) array."""

    def __init__(self, seed_keys: np.ndarray, context: np.ndarray):
        rows = np.hstack([seed_keys, context])
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
        rows = rows[order]
        mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
        mismatches[1:, :-1] = rows[1:] != rows[:-1]
        self._agreeing = mismatches.argmax(axis=1) - seed_keys.shape[1]
        self._place = np.argsort(order)

    def groups(self, suffix_indices: np.ndarray, length: int) -> np.ndarray:
        """Return group ids shared by suffixes with the same seed and ``length`` context words."""
        return np.cumsum(self._agreeing < length)[self._place[suffix_indices]] - 1


def _remove_duplicate_spans(docs: pa.Table, matches: pa.Table) -> pa.Table:
    words = WordBatch(docs["text"])
    text_indices = np.searchsorted(
        docs["doc_id"].to_numpy(), matches["doc_id"].to_numpy()
    )
    base_offsets = words.offsets[text_indices + matches["twin"].to_numpy()]
    is_removed = span_coverage_mask(
        base_offsets + matches["start"].to_numpy(),
        base_offsets + matches["end"].to_numpy(),
        len(words),
    )
    runs = find_run_offsets(
        is_removed, words.per_word(np.arange(len(docs), dtype=np.int32))
    )
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    text_indices = words.text_of(starts)
    span_offsets = np.searchsorted(text_indices, np.arange(len(docs) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], ends - words.offsets[text_indices]],
        ["start", "end"],
    )

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.byte_offsets[text_indices + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(words.byte_offsets) - sum_segments(
        byte_ends - byte_starts, span_offsets
    )
    text = pack_binary_column(words.data[keep_mask], lengths_to_offsets(sizes)).view(
        pa.string()
    )
    result = {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": sum_segments(ends - starts, span_offsets),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "text": pc.if_else(docs["text"].is_valid(), text, None),
    }
    return pa.table(
        result | {name: docs[name] for name in docs.column_names if name == "carried"}
    )

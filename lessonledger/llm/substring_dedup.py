"""Remove word windows that also occur in an earlier document, using a count-min prefilter.

Most windows occur once, and grouping them all would shuffle several times the corpus size. The
first pass therefore counts them in a sketch. The second pass groups by fingerprint only the windows
that the sketch cannot prove unique; the sketch never underestimates, so no duplicate is missed. The
third pass removes the duplicated words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lessonledger.llm.arrays import (
    span_coverage_mask,
    lengths_to_offsets,
    has_lower_ranked_duplicate,
    sum_segments,
)
from lessonledger.llm.blocks import BLOCK_BYTES, partition_into_blocks, drop_null_ids
from lessonledger.llm.count_min import CountMinSketch, estimate_counts
from lessonledger.llm.exchange import Exchange, MergedRequests, ShardRequests
from lessonledger.llm.words import WordBatch, compute_window_hashes

_FIRST_OCCURRENCE_SENTINEL = np.iinfo(np.uint32).max


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate word windows and return ``(doc_id, n_words, n_removed, text)``.

    A word is removed if it falls in a window of ``width`` consecutive words that also occurs in a
    document with a smaller id. ``text`` holds the remaining words joined by spaces. Words are
    matched exactly, using fingerprints of at least 96 bits, and windows come from the original input.

    Null, empty and short texts have no windows, so nothing is removed from them; long texts are
    never truncated. Rows that share an id each produce an output row and are not deduplicated against
    each other. Rows with a null id are dropped, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = partition_into_blocks(drop_null_ids(docs), block_bytes)
    sketch = CountMinSketch(blocks.count, block_bytes)
    exchange = _FirstOccurrenceExchange(blocks.count, block_bytes)
    estimates = estimate_counts(
        blocks,
        sketch,
        lambda docs: _hash_document_windows(WordBatch(docs["text"]), width),
    )
    requests = blocks.map_with(
        estimates,
        lambda docs, block_estimates: _emit_candidate_windows(
            docs, block_estimates, sketch, exchange, width
        ),
        exchange.schema,
    )
    return blocks.map_with(
        exchange.answer(requests),
        lambda docs, responses: _remove_duplicate_windows(
            docs, exchange.read(responses), width
        ),
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


class _FirstOccurrenceExchange(Exchange):
    """Finds the first document containing each window and returns the duplicates' start offsets."""

    fields = {
        "starts": np.uint32,
        "doc_ids": np.int64,
        "keys": np.uint64,
        "checks": np.uint32,
    }
    answer_type = np.uint32

    def merge(self, requests: ShardRequests) -> MergedRequests:
        """Forward only the requests with the smallest document id for each window."""
        dedup_columns = (
            requests[name] for name in ("doc_ids", "keys", "checks", "shards")
        )
        forwarded = np.flatnonzero(~has_lower_ranked_duplicate(*dedup_columns))
        forwarded = forwarded[np.argsort(requests["shards"][forwarded], kind="stable")]

        def expand_responses(responses: np.ndarray) -> np.ndarray:
            starts = requests["starts"].copy()
            starts[forwarded] = responses
            return starts

        return {
            name: values[forwarded] for name, values in requests.items()
        }, expand_responses

    def settle(self, requests: ShardRequests) -> np.ndarray:
        """Return the sentinel for each window's smallest document id, otherwise the start offset."""
        is_duplicate = has_lower_ranked_duplicate(
            requests["doc_ids"], requests["keys"], requests["checks"]
        )
        return np.where(is_duplicate, requests["starts"], _FIRST_OCCURRENCE_SENTINEL)


def _hash_document_windows(words: WordBatch, width: int) -> np.ndarray:
    return compute_window_hashes(words.hashes(), width)[words.window_starts(width)]


def _emit_candidate_windows(
    docs: pa.Table,
    estimates: pa.Table,
    sketch: CountMinSketch,
    exchange: _FirstOccurrenceExchange,
    width: int,
) -> pa.Table:
    """Route the block's potentially duplicated windows to the shards that compare them.

    Only the block's first document containing a window sends a request for it, so even a very
    common passage is shuffled once per block. Occurrences in later documents are known duplicates
    and carry no fingerprint.
    """
    words = WordBatch(docs["text"])
    keys = _hash_document_windows(words, width)
    is_candidate = sketch.levels(keys, estimates) > 0
    keys = keys[is_candidate]
    starts = words.window_starts(width)[is_candidate].astype(np.uint32)
    secondary_hashes = compute_window_hashes(words.hashes(seed=1), width)[starts]
    doc_ids = words.per_word(docs["doc_id"].to_numpy())[starts]
    # The secondary hash's upper half selects the shard, so fingerprints lengthen as the corpus grows.
    shards = ((secondary_hashes >> 32) * exchange.shards >> 32).astype(
        np.min_scalar_type(exchange.shards)
    )
    order = np.argsort(shards, kind="stable")
    is_duplicate = has_lower_ranked_duplicate(doc_ids, keys, secondary_hashes)[order]
    first_indices = order[~is_duplicate]
    duplicate_indices = order[is_duplicate]
    columns = {
        "shards": shards,
        "starts": starts,
        "doc_ids": doc_ids,
        "keys": keys,
        "checks": secondary_hashes,
    }
    requests = exchange.ask(
        docs, {name: values[first_indices] for name, values in columns.items()}
    )
    return exchange.remember(docs, requests, starts[duplicate_indices])


def _remove_duplicate_windows(
    docs: pa.Table, responses: np.ndarray, width: int
) -> pa.Table:
    words = WordBatch(docs["text"])
    starts = responses[responses != _FIRST_OCCURRENCE_SENTINEL]
    keep_mask = ~span_coverage_mask(starts, starts + width, len(words))
    n_kept = sum_segments(keep_mask, words.offsets)
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_kept), words.strings().filter(keep_mask)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "text": pc.binary_join(kept_words, " "),
        }
    )

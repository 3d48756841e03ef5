"""Test the array helpers shared by all operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lessonledger.llm.arrays import has_lower_ranked_duplicate
from lessonledger.llm.batches import BATCH_BYTES, rebatch_by_bytes
from lessonledger.llm.blocks import partition_into_blocks
from lessonledger.llm.count_min import CountMinSketch, estimate_counts
from lessonledger.llm.words import WordBatch, compute_window_hashes
from tests.llm.corpora import documents, generate_prose, words
from tests.support.frames import rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\x00", "😀", " ", "\n", "\x0b", "\x1c", "longword" * 4]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=6
)


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    word_batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    tokenized_docs = [words(text) for text in texts]
    assert word_batch.counts.tolist() == [
        len(doc_words) for doc_words in tokenized_docs
    ]
    assert word_batch.strings().to_pylist() == sum(tokenized_docs, [])
    windows = [
        tuple(doc_words[start : start + width])
        for doc_words in tokenized_docs
        for start in range(len(doc_words) - width + 1)
    ]
    hashes = compute_window_hashes(word_batch.hashes(), width)[
        word_batch.window_starts(width)
    ].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3)))
def test_lower_ranked_duplicate_must_match_all_key_columns(records):
    expected = [
        any(other[1:] == row[1:] and other < row for other in records)
        for row in records
    ]
    assert (
        has_lower_ranked_duplicate(*np.array(records, int).reshape(-1, 3).T).tolist()
        == expected
    )


def test_rebatching_limits_batch_size_without_splitting_rows():
    texts = ["x" * (BATCH_BYTES // 2)] * 4 + [None, "y" * 3 * BATCH_BYTES, ""]
    batches = list(rebatch_by_bytes([pa.record_batch({"text": texts})]))
    assert [len(batch) for batch in batches] == [2, 2, 2, 1]
    assert pa.Table.from_batches(batches)["text"].to_pylist() == texts


def test_count_min_sketch_never_underestimates_and_identifies_most_unique_keys(spark):
    blocks = partition_into_blocks(
        documents(spark, [(n, generate_prose(n, 200)) for n in range(60)]), 4000
    )
    sketch = CountMinSketch(blocks.count, 4000)

    def hash_words(docs):
        return WordBatch(docs["text"]).hashes()

    def get_word_levels(docs, estimates):
        levels = sketch.levels(hash_words(docs), estimates).astype(np.int32)
        return pa.table({"word": WordBatch(docs["text"]).strings(), "level": levels})

    estimates = estimate_counts(blocks, sketch, hash_words)
    word_levels = rows(
        blocks.map_with(estimates, get_word_levels, "word string, level int")
    )
    exact_counts = Counter(word for word, _ in word_levels)
    assert all(2 ** (level / 4) >= exact_counts[word] for word, level in word_levels)
    assert (
        np.mean([level == 0 for word, level in word_levels if exact_counts[word] == 1])
        > 0.9
    )

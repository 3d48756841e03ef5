"""Tests for the multi-hop shuffle between blocks and shards.

Tiny block sizes force a small corpus through the same routing as a very large one.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lessonledger.llm.blocks import BLOCK_BYTES, partition_into_blocks
from lessonledger.llm.count_min import CountMinSketch, estimate_counts
from lessonledger.llm.jaccard_join import cluster_near_duplicates
from lessonledger.llm.substring_dedup import remove_repeated_windows
from lessonledger.llm.words import WordBatch
from tests.llm.corpora import documents, edge_case_rows, duplicate_and_null_id_rows
from tests.llm.test_copies import NEAR_DUPLICATE_CORPUS
from tests.llm.test_repeats import (
    brute_force_removals,
    remaining_text,
    make_overlapping_texts,
)
from tests.support.frames import row_multiset, rows


@pytest.mark.parametrize("terabytes", [0.001, 0.2, 1, 100, 5000])
def test_block_sketch_batches_keys_at_any_corpus_size(terabytes):
    keys = np.random.default_rng(0).integers(
        2**64, size=BLOCK_BYTES // 6, dtype=np.uint64
    )
    sketch = CountMinSketch(int(terabytes * 1e12 / BLOCK_BYTES), BLOCK_BYTES)
    assert len(keys) / len(sketch.block_sketch(pa.table({"block": [77]}), keys)) >= 32


def test_merge_combines_duplicate_keys():
    entries = {
        "shards": [9, 9, 4, 9],
        "lines": [1] * 4,
        "slots": [5] * 4,
        "counts": [250, 2, 1, 9],
    }
    requests = {name: np.array(values, np.uint16) for name, values in entries.items()}
    merged, scatter = CountMinSketch(100, 9000).merge(requests)
    assert (merged["shards"].tolist(), merged["counts"].tolist()) == ([4, 9], [1, 255])
    assert scatter(np.array([0, 32])).tolist() == [32, 32, 0, 32]


def test_frequency_levels_match_across_blocks_and_are_nonzero_for_repeated_words(spark):
    corpus = [(n, f"common own{n} pair{n // 2} " + " " * 200) for n in range(600)]
    blocks = partition_into_blocks(documents(spark, corpus), 1500)
    sketch = CountMinSketch(blocks.count, 1500)

    def get_word_levels(docs, estimates):
        batch = WordBatch(docs["text"])
        levels = sketch.levels(batch.hashes(), estimates).astype(np.int32)
        return pa.table({"word": batch.strings(), "level": levels})

    estimates = estimate_counts(
        blocks, sketch, lambda docs: WordBatch(docs["text"]).hashes()
    )
    levels_by_word = defaultdict(list)
    for word, level in rows(
        blocks.map_with(estimates, get_word_levels, "word string, level int")
    ):
        levels_by_word[word].append(level)
    assert len(levels_by_word) == 901 and all(
        len(set(levels)) == 1 for levels in levels_by_word.values()
    )
    assert all(levels[0] > 0 for levels in levels_by_word.values() if len(levels) > 1)
    assert sum(levels == [0] for levels in levels_by_word.values()) > 550


@pytest.mark.parametrize(("block_bytes", "hops"), [(4000, 2), (1800, 3)])
def test_multi_hop_window_dedup_matches_brute_force_and_reuses_exchanges(
    spark, tmp_path, block_bytes, hops
):
    corpus = make_overlapping_texts() + edge_case_rows() + duplicate_and_null_id_rows()
    documents(spark, corpus).write.parquet(f"{tmp_path}/docs")
    result_df = remove_repeated_windows(
        spark.read.parquet(f"{tmp_path}/docs"), 13, block_bytes
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, len(tokens), sum(removed), remaining_text(tokens, removed))
        for doc_id, tokens, removed in brute_force_removals(corpus, 13)
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2 * hops


def test_multi_hop_shuffle_preserves_near_duplicate_clusters(spark):
    docs_df = documents(spark, NEAR_DUPLICATE_CORPUS)
    assert row_multiset(
        cluster_near_duplicates(docs_df, block_bytes=4000)
    ) == row_multiset(cluster_near_duplicates(docs_df))

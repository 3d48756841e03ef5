"""Test window and passage deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import pytest

from lessonledger.llm.substring_dedup import remove_repeated_windows
from lessonledger.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
    words,
)
from tests.support.frames import row_multiset, rows


def make_overlapping_texts(count=120):
    """Generate texts from overlapping spans of one source, plus texts with a two-word vocabulary."""
    rng = random.Random(1)
    source_words = words(generate_prose("source", 300))
    texts = []
    for seed in range(count):
        starts = [rng.randrange(len(source_words)) for _ in range(rng.randint(1, 4))]
        passages = [
            " ".join(source_words[start : start + rng.randint(3, 70)])
            for start in starts
        ]
        texts.append(f" {generate_prose(seed, rng.randint(0, 3))} ".join(passages))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_removals(corpus, width, within_documents=False):
    """Yield the document ID, words and per-word removal mask for each row with a non-null ID."""
    tokenized_docs = [
        (doc_id, words(text)) for doc_id, text in corpus if doc_id is not None
    ]

    def iter_windows(doc_id, doc_words):
        for start in range(len(doc_words) - width + 1):
            yield start, " ".join(doc_words[start : start + width]), (
                doc_id,
                start if within_documents else 0,
            )

    min_ranks = {}
    for row in tokenized_docs:
        for _, window, rank in iter_windows(*row):
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    for doc_id, doc_words in tokenized_docs:
        removal_mask = [False] * len(doc_words)
        for start, window, rank in iter_windows(doc_id, doc_words):
            if min_ranks[window] < rank:
                removal_mask[start : start + width] = [True] * width
        yield doc_id, doc_words, removal_mask


def remaining_text(doc_words, removal_mask):
    return " ".join(
        word for word, is_removed in zip(doc_words, removal_mask) if not is_removed
    )


def get_removed_spans(removal_mask):
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removal_mask)), removal_mask.__getitem__
        )
        if is_removed
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(13, 6 << 20), (13, 9000), (1, 40_000)]
)
def test_window_dedup_matches_brute_force(spark, width, block_bytes):
    corpus = make_overlapping_texts() + edge_case_rows() + duplicate_and_null_id_rows()
    assert row_multiset(
        remove_repeated_windows(documents(spark, corpus), width, block_bytes)
    ) == Counter(
        (
            doc_id,
            len(doc_words),
            sum(removal_mask),
            remaining_text(doc_words, removal_mask),
        )
        for doc_id, doc_words, removal_mask in brute_force_removals(corpus, width)
    )


@pytest.mark.parametrize(
    ("width", "within_documents", "crowd"),
    [(50, False, 1000), (50, True, 5), (9, False, 1000), (8, True, 8), (2, False, 20)],
)
def test_passage_dedup_matches_brute_force(spark, width, within_documents, crowd):
    corpus = (
        make_overlapping_texts()
        + edge_case_rows()
        + ([] if within_documents else duplicate_and_null_id_rows())
    )
    result = remove_repeated_passages(
        documents(spark, corpus),
        width,
        within_documents,
        crowd=crowd,
        block_bytes=20_000,
    )
    assert Counter(
        (
            *id_and_counts,
            tuple(tuple(span.values()) for span in spans),
            " ".join(words(text)),
        )
        for *id_and_counts, spans, text in rows(result)
    ) == Counter(
        (
            doc_id,
            len(doc_words),
            sum(removal_mask),
            get_removed_spans(removal_mask),
            remaining_text(doc_words, removal_mask),
        )
        for doc_id, doc_words, removal_mask in brute_force_removals(
            corpus, width, within_documents
        )
    )


def test_passage_dedup_preserves_whitespace_and_passthrough_columns(spark):
    corpus = [
        (1, "a b c d", "en", "first"),
        (2, "  Title\n\na b\tc d\nThe  end\n", None, "second"),
        (3, " b c d ", "de", None),
        (4, None, "fr", "fourth"),
    ]
    result = remove_repeated_passages(
        documents(spark, corpus), 3, carry=["source", "block"]
    )
    assert sorted(rows(result.select("doc_id", "text", "source", "block"))) == [
        (1, "a b c d", "first", "block"),
        (2, "  Title\n\nThe  end\n", "second", "block"),
        (3, " ", None, "block"),
        (4, None, "fourth", "block"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_passages])
def test_text_shuffle_is_reused_across_all_three_passes(spark, sample_dir, remove):
    result = remove(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
    assert "hashpartitioning(block" not in plan

"""Tests for exact and near-duplicate detection against brute-force implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lessonledger.llm import exact_dedup
from lessonledger.llm.arrays import lengths_to_offsets
from lessonledger.llm.exact_dedup import find_exact_duplicates
from lessonledger.llm.jaccard_join import cluster_near_duplicates, similarity_join
from lessonledger.llm.signature_tree import find_similar_pairs
from tests.llm.corpora import (
    documents,
    lower_words,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
    words,
)
from tests.support.frames import row_multiset, rows


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in", "run_rows"),
    [("smallest", min, 3, 20), ("largest", max, 16, 10**6)],
)
def test_exact_duplicates_match_brute_force(spark, keep, pick, fan_in, run_rows):
    rng = random.Random(2)
    texts = [
        "common" if rng.random() < 0.34 else f"text {rng.randrange(400)}"
        for _ in range(900)
    ]
    corpus = [*enumerate(texts), *edge_case_rows(), *duplicate_and_null_id_rows()]
    ids_by_digest = defaultdict(list)
    for doc_id, text in corpus:
        if doc_id is not None:
            ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(
                doc_id
            )
    assert row_multiset(
        find_exact_duplicates(documents(spark, corpus), keep, fan_in, run_rows)
    ) == Counter(
        (doc_id, pick(ids), len(ids), doc_id == pick(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )


def test_merge_raises_on_hash_collision():
    # The entries are synthetic because no real SHA-256 collision is known.
    entries = np.array(
        [(b"d", 5, 1, 7, 1), (b"d", 5, 2, 8, 1)], exact_dedup._ENTRY_DTYPE
    )
    with pytest.raises(ValueError, match="share a SHA-256 digest"):
        exact_dedup._merged(entries)


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.booleans(),
)
@settings(deadline=None)
def test_find_similar_pairs_matches_brute_force(token_sets, threshold, two_trees):
    sizes = np.array([len(token_set) for token_set in token_sets])
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.uint64
    )
    join_side = np.arange(len(token_sets)) % 3 == 0 if two_trees else None
    batches = find_similar_pairs(
        tokens, lengths_to_offsets(sizes), sizes, threshold, join_side
    )
    assert sorted(
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch[:2])
    ) == [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if len(token_sets[a] & token_sets[b])
        >= threshold * len(token_sets[a] | token_sets[b])
        and not (two_trees and join_side[a] == join_side[b])
    ]


def make_near_duplicate_clusters():
    """Generate a large cluster near the threshold, chains of edits, and texts sharing boilerplate."""
    rng = random.Random(3)

    def apply_random_edits(text, n_edits):
        tokens = words(text)
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "y", "z"], k=rng.randint(0, 2)
            )
        return " ".join(tokens)

    texts = [
        apply_random_edits(generate_prose("large", 90), rng.randint(0, 4))
        for _ in range(150)
    ]
    for chain in range(8):
        texts.append(generate_prose(chain, rng.randint(30, 120)))
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2)))
    texts += [
        f"{generate_prose(100 + n, rng.randint(1, 12))} {generate_prose('footer', 40)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_links(corpus, width, threshold):
    """Return each document's shingles and the Jaccard similarity of pairs that meet the threshold."""
    shingle_sets = defaultdict(frozenset)
    for doc_id, text in corpus:
        tokens = lower_words(text)
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingle_sets[doc_id] |= {
            " ".join(tokens[start : start + width]) for start in starts
        }
    shingle_sets.pop(None, None)
    similar_pairs = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and overlap >= threshold * union:
            similar_pairs[a, b] = overlap / union
    return shingle_sets, similar_pairs


THRESHOLD_ROWS = [
    (3000, "p q r s t u v"),
    (3001, "P Q R S T U V w"),
    (3002, "p q r s t u"),
]
NEAR_DUPLICATE_CORPUS = (
    make_near_duplicate_clusters()
    + edge_case_rows()
    + duplicate_and_null_id_rows()
    + THRESHOLD_ROWS
)


@pytest.mark.parametrize(
    ("width", "threshold", "tree_tokens"),
    [(5, 0.75, 250_000), (5, 0.75, 4000), (2, 0.875, 9000)],
)
def test_near_duplicates_match_brute_force(spark, width, threshold, tree_tokens):
    shingle_sets, similar_pairs = brute_force_links(
        NEAR_DUPLICATE_CORPUS, width, threshold
    )
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in similar_pairs:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    docs_df = documents(spark, NEAR_DUPLICATE_CORPUS)
    result_df = cluster_near_duplicates(
        docs_df, width, threshold, tree_tokens, block_bytes=30_000
    )
    assert sorted(rows(result_df)) == sorted(
        (n, len(shingles), min(clusters[n])) for n, shingles in shingle_sets.items()
    )


def test_similarity_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    shingle_sets, similar_pairs = brute_force_links(NEAR_DUPLICATE_CORPUS, 5, 0.75)
    canonical_ids = {
        shingles: n
        for n, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    canonical_df, pairs_df = similarity_join(
        documents(spark, NEAR_DUPLICATE_CORPUS), tree_tokens=9000
    )
    assert row_multiset(canonical_df) == Counter(
        (n, canonical_ids.get(shingles, n)) for n, shingles in shingle_sets.items()
    )
    assert row_multiset(pairs_df) == Counter(
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if {*pair} <= {*canonical_ids.values()}
    )

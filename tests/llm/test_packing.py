"""Tests that sequence packing preserves all tokens, respects the window and needs little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lessonledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
)
from lessonledger.llm.packing_plan import nonnegative_least_squares, plan_slots
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
)
from tests.support.frames import create_df, rows


def sequence_lengths(histogram):
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    sequence_ids = np.full(len(lengths), -1)
    for first, last, first_sequence_id, pieces_per_sequence in plan_slots(histogram):
        assert (sequence_ids[first : last + 1] == -1).all()
        sequence_ids[first : last + 1] = (
            first_sequence_id + np.arange(last + 1 - first) // pieces_per_sequence
        )
    return np.bincount(sequence_ids, lengths)


@given(st.sampled_from([1, 7, 64, 300, 2048]), st.data())
@settings(deadline=None, max_examples=60)
def test_plan_assigns_each_piece_once_without_overflow(window, data):
    histogram = np.zeros(window + 1, np.int64)
    counts = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 500), max_size=30)
    )
    histogram[list(counts)] = list(counts.values())
    packed_lengths = sequence_lengths(histogram)
    assert ((0 < packed_lengths) & (packed_lengths <= window)).all()


@pytest.mark.parametrize("median", [30, 300, 700])
def test_plan_padding_is_below_one_percent(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.9, 50_000).astype(int)
        % 2048
        + 1
    )
    assert sequence_lengths(np.bincount(lengths, minlength=2049)).mean() > 0.99 * 2048


def test_plan_finds_combinations_missed_by_greedy_longest_first():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert sequence_lengths(histogram).tolist() == [10] * 1000


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(1, 1, 12)
    solution = nonnegative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-7
        and np.allclose(gradient[solution > 0], 0)
    )


def test_sequences_contain_every_document(spark, vocabulary, tiktoken_ids):
    corpus = (
        [(n, generate_prose(n % 70, n % 70)) for n in range(300)]
        + edge_case_rows()
        + duplicate_and_null_id_rows()
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, corpus), vocabulary, end_id=1, window=100
    )
    assigned_df = assign_to_sequences(
        pieces_df.withColumns({"offset": pieces_df.start, "rank": pieces_df.start}), 100
    )
    sequences = {
        sequence_id: rest
        for sequence_id, *rest in rows(assemble_sequences(assigned_df, 100, pad_id=7))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, spans = Counter(), defaultdict(list)
    for piece in assigned_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id][2], "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids)] += 1
        spans[piece.sequence_id].append((piece.offset, piece.offset + piece.length))
    tokenized_docs = [(doc_id, [*tiktoken_ids(text), 1]) for doc_id, text in corpus]
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 100]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )
    for sequence_id, (n_tokens, offsets, _) in sequences.items():
        assert sorted(spans[sequence_id]) == list(
            zip([0, *offsets[1:]], [*offsets[1:], n_tokens])
        )


@pytest.mark.parametrize(("length", "padding"), [(4, 0), (5, 5), (10, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, length, padding):
    piece = (0, 0, length, np.full(length, 3, "<u4").tobytes())
    assigned_df = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", [piece]
    )
    ids = assemble_sequences(assigned_df, 10, pad_id=7).first().ids
    assert np.frombuffer(ids, "<u4").tolist() == [3] * length + [7] * padding


def test_rejects_pieces_longer_than_window(spark):
    with pytest.raises(ValueError, match="longer than 8"):
        assign_to_sequences(
            create_df(spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9)]),
            8,
        )

"""End-to-end tests for the predefined corpus queries and the pipeline."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lessonledger.llm import queries
from lessonledger.llm.stages import DOCUMENT_COLUMNS
from lessonledger.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    duplicate_and_null_id_rows,
    words,
)
from tests.support.duck import assert_matches_sql
from tests.support.frames import row_multiset, rows, read_input_rows

WITH_SQL = {
    queries.host_quality: queries.HOST_QUALITY_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.exact_copies: queries.EXACT_COPIES_SQL,
    queries.repeated_windows: queries.REPEATED_WINDOWS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.token_totals,
    queries.packed_pieces,
    queries.document_quality,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, WITH_SQL[query])


@pytest.mark.parametrize("query", [*WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not rows(query(spark, str(tmp_path)))


def test_round_trip_digests_match_tiktoken(spark, sample_dir, tiktoken_ids):
    def build_expected_row(doc_id, text, *_):
        ids = np.array(tiktoken_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    expected = Counter(
        build_expected_row(*row) for row in read_input_rows(sample_dir, "documents")
    )
    assert row_multiset(queries.token_round_trip(spark, sample_dir)) == expected


def test_each_stage_produces_expected_output(spark, tmp_path, tiktoken_ids):
    clean = {n: generate_prose(n, 100) for n in range(60)}
    # Synthetic low-quality texts, then an exact duplicate, a near duplicate, a text that quotes
    # a passage, and a text that contains only that passage.
    low_quality = {
        n: generate_prose(n, 100).replace(" ", "$$$ ") for n in range(100, 108)
    }
    passage = " ".join(words(clean[3])[20:80])
    unique_text = generate_prose("own", 90)
    duplicates = {
        200: clean[1],
        201: f"{clean[2]} More.",
        202: f"{passage} {unique_text}",
        203: passage,
    }
    docs_df = documents(spark, list((clean | low_quality | duplicates).items()))
    expected = clean | low_quality | duplicates
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, [1], [201], [203]]
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        assert sorted(row[0] for row in rows(docs_df)) == sorted(expected)

    expected[202] = unique_text
    assert row_multiset(docs_df) == Counter(
        (n, text, None, None, len(text)) for n, text in expected.items()
    )
    packed_df = corpus_pipeline.packing(spark, docs_df, str(tmp_path))
    assert dict(rows(packed_df.select("doc_id", "ids_crc32"))) == {
        n: zlib.crc32(np.array([*tiktoken_ids(text), 1], "<u4"))
        for n, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.exact_dedup, [1000, 1001, 1006, -(2**63), 2000, 2000, None]),
        (corpus_pipeline.jaccard_join, [1004, 1007, 1008, 1011, 2**63 - 1, None]),
        (corpus_pipeline.suffix_array_dedup, [1007, 1008, 1011, 2**63 - 1, 2001, None]),
    ],
)
def test_dedup_stages_handle_edge_cases(spark, tmp_path, stage, gone):
    corpus = edge_case_rows() + duplicate_and_null_id_rows()
    result_df = stage(spark, documents(spark, corpus), str(tmp_path))
    assert result_df.columns == list(DOCUMENT_COLUMNS)
    assert Counter(row[0] for row in rows(result_df)) == Counter(
        n for n, _ in corpus
    ) - Counter(gone)


def test_quality_and_packing_stages_handle_edge_cases(spark, tmp_path):
    corpus = edge_case_rows() + duplicate_and_null_id_rows()
    docs_df = documents(spark, corpus)
    accepted_df = corpus_pipeline.quality_classifier(spark, docs_df, str(tmp_path))
    assert accepted_df.columns == list(DOCUMENT_COLUMNS)
    accepted_rows = row_multiset(accepted_df.select("doc_id", "text"))
    assert Counter(duplicate_and_null_id_rows()) <= accepted_rows and all(
        words(text) for _, text in accepted_rows
    )
    packed_df = corpus_pipeline.packing(spark, docs_df, str(tmp_path)).filter(
        "start = 0"
    )
    assert Counter(row[0] for row in rows(packed_df)) == Counter(n for n, _ in corpus)

"""Tests for the token ledger on batch and streaming change feeds, against a full recount."""

import pytest
from pyspark.errors import StreamingQueryException

from lessonledger.llm.byte_pairs import BpeVocabulary
from lessonledger.llm.token_ledger import TokenLedger
from tests.llm.corpora import documents, edge_case_rows, duplicate_and_null_id_rows
from tests.llm.test_tokens import expected_token_totals
from tests.support.frames import row_multiset, create_df

CHANGES_SCHEMA = "doc_id bigint, text string, lang string, source string, revision int, deleted boolean"
BYTE_VOCABULARY = BpeVocabulary("bytes", [bytes([byte]) for byte in range(256)])


def expected_byte_totals(corpus):
    return expected_token_totals(
        [row[:4] for row in corpus],
        BYTE_VOCABULARY.version,
        lambda text: len(text.encode()),
    )


def test_applies_latest_change_per_document(spark, tmp_path, vocabulary, tiktoken_ids):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_rows = [(n, f"text {n}", "en", "web") for n in range(1, 6)]
    ledger.upsert("in bytes", documents(spark, initial_rows), BYTE_VOCABULARY)
    ledger.upsert("in tokens", documents(spark, initial_rows), vocabulary)
    superseded = [
        (1, "a draft", "en", "web", 1, False),
        (1, "undated", "en", "web", None, False),
        (2, None, None, None, 1, True),
        (4, "as late as its delete", "en", "web", 3, False),
    ]
    upserts = [
        (1, "the final text", "en", "web", 2, None),
        (2, "back", "de", None, 2, False),
    ]
    upserts += [
        (*row, None, "odd", None, None)
        for row in edge_case_rows() + duplicate_and_null_id_rows()
    ]
    deletes = [(n, None, None, None, 3, True) for n in (4, 5, 99, None)]
    changes_df = create_df(
        spark, CHANGES_SCHEMA, superseded + upserts + deletes
    ).selectExpr("*", "1 AS state")

    assert ledger.apply("feed", changes_df, BYTE_VOCABULARY)
    assert not ledger.apply("feed", changes_df, BYTE_VOCABULARY)
    assert ledger.apply(
        "quiet day", create_df(spark, CHANGES_SCHEMA, []), BYTE_VOCABULARY
    )
    bpe_totals = expected_token_totals(
        initial_rows[:3], vocabulary.version, lambda text: len(tiktoken_ids(text))
    )
    assert (
        row_multiset(ledger.totals())
        == expected_byte_totals([*upserts, initial_rows[2]]) + bpe_totals
    )


def test_stream_applies_batch_once_after_post_commit_failure(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    feed_path = f"{tmp_path}/feed"
    first_batch = [(1, "one", "en", "web", 1, False), (2, "two", "en", "web", 1, False)]
    second_batch = [
        (1, "one more", "en", "web", 2, False),
        (2, None, None, None, 2, True),
    ]
    original_apply = TokenLedger.apply
    apply_results = []

    def fail_after_first_commit(*args):
        apply_results.append(original_apply(*args))
        if len(apply_results) == 1:
            raise InterruptedError

    def append_and_process(changes):
        create_df(spark, CHANGES_SCHEMA, changes).write.mode("append").parquet(
            feed_path
        )
        stream_df = spark.readStream.schema(CHANGES_SCHEMA).parquet(feed_path)
        ledger.follow("crawler", stream_df, BYTE_VOCABULARY).awaitTermination()

    monkeypatch.setattr(TokenLedger, "apply", fail_after_first_commit)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        append_and_process(first_batch)
    assert row_multiset(ledger.totals()) == expected_byte_totals(first_batch)
    append_and_process(second_batch)
    assert apply_results == [True, False, True]
    assert row_multiset(ledger.totals()) == expected_byte_totals(second_batch[:1])

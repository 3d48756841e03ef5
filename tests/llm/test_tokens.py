"""Test encoding against reference tokenizer libraries, and the token ledger against a full recount."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lessonledger.llm import token_ledger
from lessonledger.llm.arrays import unpack_column, pack_binary_column
from lessonledger.llm.byte_pairs import BpeVocabulary, read_vocabulary
from lessonledger.llm.encoding import decode, encode
from lessonledger.llm.token_ledger import TokenLedger, count_tokens
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpora import documents, edge_case_rows, duplicate_and_null_id_rows
from tests.support.frames import row_multiset, rows, read_input_rows

TEXT_FRAGMENTS = [
    *"stremvldS'''   \n\t\r.!09aé٣½😀한\u00a0\u0085\u2003\u3000\u0301\x1c\x00",
    *(
        "'ll",
        "'re",
        "'ve",
        " the",
        "ing",
        "<|endoftext|>",
        "a" * 30,
        " " * 30,
        "-" * 30,
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)


def encode_to_id_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_pretokenization_matches_regex_and_encoding_matches_tiktoken(
    vocabulary, tiktoken_ids, texts
):
    data, offsets = unpack_column(pa.array(texts, pa.string()))
    pretoken_offsets = np.append(
        np.flatnonzero(vocabulary.pretoken_starts(data, offsets)), len(data)
    )
    expected = [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]
    assert pack_binary_column(data, pretoken_offsets).to_pylist() == expected
    assert encode_to_id_lists(vocabulary, texts) == [
        tiktoken_ids(text) for text in texts
    ]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, tiktoken_ids):
    # An apostrophe joins the preceding character only if that is not a letter, number or whitespace.
    text = "'s".join(chr(n) for n in range(0x40000) if not 0xD800 <= n < 0xE000)
    assert encode_to_id_lists(vocabulary, [text]) == [tiktoken_ids(text)]


def test_json_vocabulary_encoding_matches_tokenizers_library(sample_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = [
        row[1] or ""
        for row in read_input_rows(sample_dir, "documents") + edge_case_rows()
    ]
    texts += [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=200))
        for seed in range(50)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_id_lists(read_vocabulary("byte_bpe_50k.json"), texts) == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="plain byte-level"):
        read_vocabulary("word_bpe_49k.json")
    tokenizer_config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_bytes()
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="order of its merges"):
        read_vocabulary("reversed.json", str(tmp_path))


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(32_768, 256), (40, 20), (23, 0), (12, 11)]
)
def test_chunked_encoding_preserves_token_ids_and_round_trips(
    spark, vocabulary, tiktoken_ids, chunk, overlap
):
    corpus = [
        (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n))) for n in range(150)
    ]
    corpus += duplicate_and_null_id_rows() + (
        edge_case_rows() if chunk - overlap > 1 else []
    )
    encoded = encode(documents(spark, corpus), vocabulary, chunk, overlap)
    assert row_multiset(decode(encoded, vocabulary)) == Counter(
        (doc_id, np.array(tiktoken_ids(text), "<u4").tobytes(), (text or "").encode())
        for doc_id, text in corpus
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # Deliberately corrupted text.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        decode(encode(docs, vocabulary), vocabulary).first().decoded
        == "a\ufffdb".encode()
    )


def expected_token_totals(corpus, version, token_count_fn):
    totals = {}
    for doc_id, text, lang, source in corpus:
        if doc_id is not None:
            metrics = np.array(
                [1, token_count_fn(text or ""), len((text or "").encode())]
            )
            totals[source, lang, version] = (
                totals.get((source, lang, version), 0) + metrics
            )
    return Counter(
        (*group_key, *metrics.tolist()) for group_key, metrics in totals.items()
    )


def test_ledger_matches_full_recount_after_upserts_and_deletes(
    spark, tmp_path, vocabulary, tiktoken_ids
):
    ledger = TokenLedger(spark, str(tmp_path))
    byte_vocabulary = BpeVocabulary("bytes", [bytes([byte]) for byte in range(256)])

    def recompute_totals(corpus):
        return expected_token_totals(
            corpus, vocabulary.version, lambda text: len(tiktoken_ids(text))
        )

    unchanged_rows = [
        (*row, "en", None) for row in edge_case_rows() + duplicate_and_null_id_rows()
    ]
    initial_rows = [
        (1, "a text", "en", "web"),
        (2, "ein Text", "de", "web"),
        (3, "gone", None, "mail"),
    ]
    updated_rows = [
        (1, "a rather longer text", "en", "web"),
        (2, "ein Text", "de", "books"),
    ]
    assert not rows(ledger.totals())
    assert ledger.upsert(
        "first", documents(spark, unchanged_rows + initial_rows), vocabulary
    )
    assert row_multiset(ledger.totals()) == recompute_totals(
        unchanged_rows + initial_rows
    )

    assert ledger.upsert(
        "revise", documents(spark, updated_rows + unchanged_rows[:5]), vocabulary
    )
    assert not ledger.upsert(
        "first", documents(spark, unchanged_rows + initial_rows), vocabulary
    )
    assert row_multiset(ledger.totals()) == recompute_totals(
        unchanged_rows + updated_rows + initial_rows[2:]
    )
    deltas = (
        ledger.deltas().filter("doc_id IN (1, 2, 1003)").select("doc_id", "documents")
    )
    assert row_multiset(deltas) == Counter(
        [(1, 1), (1, 0), (2, 1), (2, -1), (2, 1), (1003, 1)]
    )

    assert ledger.upsert(
        "other tokenizer", documents(spark, initial_rows), byte_vocabulary
    )
    assert ledger.delete(
        "delete", documents(spark, [(n, None) for n in (3, 3, 99, None)])
    )
    assert not ledger.delete("delete", documents(spark, initial_rows))
    byte_totals = expected_token_totals(initial_rows[:2], byte_vocabulary.version, len)
    assert (
        row_multiset(TokenLedger(spark, str(tmp_path)).totals())
        == recompute_totals(unchanged_rows + updated_rows) + byte_totals
    )


def test_retried_uncommitted_batch_is_counted_once(
    spark, tmp_path, vocabulary, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    docs = documents(spark, [(1, "one two", "en", "web")])
    original_write = type(docs.write).parquet

    def fail_on_commit(writer, path):
        if "/commits/" in path:
            raise InterruptedError
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(docs.write), "parquet", fail_on_commit)
        ledger.upsert("batch", docs, vocabulary)
    assert not rows(ledger.totals()) and not rows(ledger.deltas())
    assert ledger.upsert("batch", docs, vocabulary)
    assert rows(ledger.totals()) == [("web", "en", vocabulary.version, 1, 2, 7)]


def test_snapshot_sync_tokenizes_only_changed_documents(
    spark, tmp_path, vocabulary, tiktoken_ids, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    tokenized_doc_ids = []
    byte_vocabulary = BpeVocabulary("bytes", [bytes([byte]) for byte in range(256)])
    unchanged_rows = [
        (*row, None, "web") for row in edge_case_rows() + duplicate_and_null_id_rows()
    ]
    initial_rows = [
        (1, "the house", "en", "web"),
        (2, "moved", "en", "web"),
        (3, "gone", None, None),
    ]
    updated_rows = [
        (1, "xq zv jkw", "en", "web"),
        (2, "moved", "en", None),
        (4, "new", "en", "web"),
    ]
    ledger.upsert("first", documents(spark, unchanged_rows + initial_rows), vocabulary)
    ledger.upsert("other tokenizer", documents(spark, initial_rows), byte_vocabulary)
    byte_totals = expected_token_totals(initial_rows, byte_vocabulary.version, len)

    def count_tokens_spy(docs, vocabulary):
        tokenized_doc_ids.extend(doc_id for (doc_id,) in rows(docs.select("doc_id")))
        return count_tokens(docs, vocabulary)

    monkeypatch.setattr(token_ledger, "count_tokens", count_tokens_spy)
    assert ledger.sync(
        "second", documents(spark, unchanged_rows + updated_rows), vocabulary
    )
    assert not ledger.sync("second", documents(spark, []), vocabulary)
    assert sorted(tokenized_doc_ids) == [1, 2, 4]
    expected = expected_token_totals(
        unchanged_rows + updated_rows,
        vocabulary.version,
        lambda text: len(tiktoken_ids(text)),
    )
    assert row_multiset(ledger.totals()) == expected + byte_totals
    assert ledger.sync("third", documents(spark, []), vocabulary)
    assert row_multiset(ledger.totals()) == byte_totals


def test_consolidate_compacts_history_and_preserves_totals(spark, tmp_path, vocabulary):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_docs = documents(spark, [(1, "one", "en", "web"), (2, "two", "en", "web")])
    ledger.upsert("first", initial_docs, vocabulary)
    ledger.delete("second", initial_docs.filter("doc_id = 2"))
    assert ledger.consolidate("balance") and not ledger.consolidate("balance")
    assert rows(ledger.deltas().select("doc_id", "tokens")) == [(1, 1)]
    assert not ledger.upsert("first", initial_docs, vocabulary)
    assert rows(ledger.totals()) == [("web", "en", vocabulary.version, 1, 1, 3)]
    ledger.upsert("third", documents(spark, [(1, "one two", "en", "web")]), vocabulary)
    assert rows(ledger.totals()) == [("web", "en", vocabulary.version, 1, 2, 7)]

"""Byte-level BPE encoding in overlapping chunks, and decoding.

Chunks are pre-tokenised independently and in parallel, so boundaries near a chunk's edges may be
wrong. Pre-tokenisation never looks back past a boundary, so two chunks that share a boundary in
their overlap agree from that point on and can be merged there. Texts that fit in a single chunk
are encoded map-side, without a shuffle.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    substring,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from lessonledger.llm.arrays import unpack_column, pack_binary_column
from lessonledger.llm.batches import map_batches
from lessonledger.llm.blocks import document_columns
from lessonledger.llm.byte_pairs import BpeVocabulary

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
# A boundary at least this many bytes before a chunk's end is independent of the text after the chunk.
_LOOKAHEAD_BYTES = 8


def encode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``, with token ids packed as little-endian uint32.

    Chunk and overlap sizes do not affect the result, even if a pre-token exceeds them. Null and
    empty texts produce no token ids, and invalid UTF-8 is replaced with U+FFFD. Rows with a null or
    duplicate ``doc_id`` are encoded normally. Empty input returns an empty DataFrame.
    """
    if not 0 <= overlap_chars < chunk_chars:
        raise ValueError("the overlap must be shorter than a chunk")
    texts = docs.select(*document_columns()).withColumn("text", sanitize_text())
    fits_one_chunk = length("text") <= chunk_chars

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": pack_binary_column(*vocabulary.encode(batch["text"])),
        }

    def pretokenise(batch: pa.RecordBatch) -> dict:
        data, offsets = unpack_column(batch["text"])
        start_masks = np.split(vocabulary.pretoken_starts(data, offsets), offsets[1:-1])
        columns = dict(zip(batch.column_names, batch.columns))
        return columns | {
            "starts": [np.packbits(mask).tobytes() for mask in start_masks]
        }

    def merge_and_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_chunks(pa.Table.from_batches(batches), vocabulary)

    chunks = _split_into_chunks(
        texts.filter(~fits_one_chunk), chunk_chars, chunk_chars - overlap_chars
    )
    # Grouping distributes a text's chunks across tasks and deduplicates the chunks of identical rows.
    chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    schema = StructType([*chunks.schema, StructField("starts", BinaryType())])
    pretokenised = map_batches(chunks, pretokenise, schema)
    encoded_long_texts = pretokenised.groupBy("doc_id", "version").applyInArrow(
        merge_and_encode, _ENCODED_SCHEMA
    )
    return map_batches(
        texts.filter(fits_one_chunk), encode_batch, _ENCODED_SCHEMA
    ).unionByName(encoded_long_texts)


def decode(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return ``(doc_id, ids, decoded)``, concatenating the raw bytes of each row's tokens.

    ``decoded`` is binary because a truncated sequence may end mid-character. Null ``ids`` decode to
    empty bytes, and an out-of-vocabulary token id raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        decoded = vocabulary.decode(*unpack_column(batch["ids"], np.uint32))
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    rows = encoded.select(col("doc_id").cast("bigint"), "ids")
    return map_batches(rows, decode_batch, f"{_ENCODED_SCHEMA}, decoded binary", "ids")


def sanitize_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as the tokenizer requires."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, stride: int) -> DataFrame:
    """Split texts into numbered chunks, with ``advance`` as the byte distance to the next chunk.

    ``version`` is a content hash that distinguishes different texts with the same ``doc_id``.
    """
    # Extract all chunks in one scan; a substring per chunk would recount characters from the start.
    pattern = f"(?s)(?=(.{{1,{chunk_chars}}})).{{1,{stride}}}"
    versioned = texts.withColumn("version", xxhash64("text"))
    chunks = posexplode(regexp_extract_all("text", lit(pattern), 1)).alias(
        "number", "text"
    )
    return versioned.select("doc_id", "version", chunks).withColumn(
        "advance", octet_length(substring("text", 1, stride))
    )


def _encode_chunks(
    chunks: pa.Table, vocabulary: BpeVocabulary
) -> Iterator[pa.RecordBatch]:
    """Merge and encode one text's chunks, yielding the result once per original input row."""
    data, start_mask = _merge_chunks(chunks.sort_by("number"), vocabulary)
    token_ids = pack_binary_column(
        *vocabulary.encode_pieces(data, np.array([0, len(data)]), start_mask)
    )
    row = pa.record_batch(
        {"doc_id": chunks["doc_id"][:1].combine_chunks(), "ids": token_ids}
    )
    return repeat(row, chunks["copies"][0].as_py())


def _merge_chunks(
    chunks: pa.Table, vocabulary: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reassembled text's bytes and a boolean mask of its pre-token starts."""
    content, offsets = unpack_column(chunks["text"])
    byte_strides = chunks["advance"].to_pylist()
    data = np.empty(sum(byte_strides), np.uint8)
    start_mask = np.zeros(sum(byte_strides), bool)
    start_mask[0] = True
    begin = last_boundary = 0
    for chunk, packed_mask, byte_stride in zip(
        np.split(content, offsets[1:-1]), chunks["starts"], byte_strides
    ):
        end = begin + len(chunk)
        safe_end = end if end == len(data) else max(end - _LOOKAHEAD_BYTES, begin)
        data[begin:end] = chunk
        chunk_mask = (
            np.unpackbits(np.frombuffer(packed_mask.as_buffer(), np.uint8))[
                : safe_end - begin
            ]
            > 0
        )
        shared_starts = np.flatnonzero(chunk_mask & start_mask[begin:safe_end])
        if len(shared_starts):
            start_mask[begin + shared_starts[0] : safe_end] = chunk_mask[
                shared_starts[0] :
            ]
        elif chunk_mask[1:].any() or end == len(data):
            # A pre-token spans the whole overlap, so re-split from the last confirmed boundary.
            recomputed_mask = vocabulary.pretoken_starts(
                data[last_boundary:end], np.array([0, end - last_boundary])
            )
            start_mask[last_boundary:safe_end] = recomputed_mask[
                : safe_end - last_boundary
            ]
        if len(boundaries := np.flatnonzero(start_mask[begin:safe_end])):
            last_boundary = begin + boundaries[-1]
        begin += byte_stride
    return data, start_mask

"""Pack tokenised documents into training sequences with little padding.

Only documents longer than the context window are split. :func:`tokenize_into_pieces` tokenises
once, :func:`assign_to_sequences` assigns each piece to a sequence, and :func:`assemble_sequences`
builds the padded sequences.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lessonledger.llm.arrays import lengths_to_offsets, pack_binary_column
from lessonledger.llm.batches import map_batches
from lessonledger.llm.byte_pairs import ID_TYPE, BpeVocabulary
from lessonledger.llm.encoding import sanitize_text
from lessonledger.llm.packing_plan import Slot, plan_slots
from lessonledger.sizing import get_shuffle_partitions
from lessonledger.sources.scratch import materialize


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: BpeVocabulary, end_id: int, window: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``window`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, with ``ids`` packed as little-endian
    unsigned 32-bit integers. Null or empty text yields one piece containing only ``end_id``. Rows
    with null or duplicate ids are processed normally.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        ) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pack_binary_column(
                np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            ),
        }

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(texts_df, tokenize_batch, schema)


def assign_to_sequences(
    pieces_df: DataFrame, window: int, max_depth: int = 3
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Columns other than ``doc_id``, ``start`` and ``length`` are passed through, so drop unneeded
    ones first. Existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate pieces
    are assigned separately, and empty input produces empty output. Only the length histogram is
    collected to the driver.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    valid_length = when(col("length").between(1, window), col("length"))
    for length, count in pieces_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces are empty or longer than {window} tokens")
        histogram[length] = count
    slots_df = spark.createDataFrame(
        _index_slots_by_length(plan_slots(histogram, max_depth), histogram)
    )

    ranked_df = _rank_within_length(
        pieces_df.select("length", struct("*").alias("piece"))
    )
    in_slot = expr("rank + shorter BETWEEN first AND last")
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(in_slot)
    sequence_id = expr("first_sequence + (rank + shorter - first) div per_sequence")
    offset_window_spec = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "rank"
    )
    return assigned_df.withColumn("sequence_id", sequence_id).select(
        "piece.*",
        "sequence_id",
        (F.sum("length").over(offset_window_spec) - col("length")).alias("offset"),
    )


def assemble_sequences(assigned_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate assigned pieces into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``offsets`` holds the start of each piece. ``ids`` is padded to ``window`` tokens unless
    ``n_tokens`` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew on common lengths."""
    num_salts = lit(get_shuffle_partitions(pieces_df.sparkSession))
    salted_df = pieces_df.withColumn(
        "salt", pmod(xxhash64("piece.doc_id", "piece.start"), num_salts)
    )
    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    base_ranks_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", base_rank.alias("base"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece")
    )
    return salted_df.join(base_ranks_df, ["length", "salt"]).select(
        "length", "piece", (col("base") + rank_in_salt - 1).alias("rank")
    )


def _index_slots_by_length(slots: list[Slot], histogram: np.ndarray) -> pa.Table:
    """Return one row per slot and length it covers. ``shorter`` counts all shorter pieces."""
    rank_ends = np.cumsum(histogram)
    rows = [
        (length, rank_ends[length] - histogram[length], *slot)
        for slot in slots
        for length in range(
            rank_ends.searchsorted(slot.first, "right"),
            rank_ends.searchsorted(slot.last, "right") + 1,
        )
    ]
    column_names = ["length", "shorter", *Slot._fields]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )

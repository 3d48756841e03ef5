"""Exact deduplication using a tree merge of sorted digest runs.

Documents are hash-partitioned into lanes, and each lane sorts its digests into a run. In each round,
lanes whose ids differ in a single digit exchange runs: each receives one slice of their shared
digest range from all of them and merges the slices. Every digest is thus reduced along its own
binomial tree, lanes stay balanced, and no task holds more than one lane of data. Merging keeps one
entry per text, so even a text that makes up a third of the corpus takes only one entry per run.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from lessonledger.llm.arrays import unpack_column, pack_binary_column, find_run_offsets
from lessonledger.llm.blocks import document_columns, drop_null_ids
from lessonledger.operators.joins import spread_join
from lessonledger.sizing import get_shuffle_partitions
from lessonledger.sources.scratch import materialize

_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("size", "i8"),
        ("checksum", "i8"),
        ("rank", "i8"),
        ("rows", "i8"),
    ]
)
_RUNS_SCHEMA = "lane bigint, run binary"


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 16, run_rows: int = 250_000
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Each group of identical texts keeps its ``"smallest"`` or ``"largest"`` id. A merge reads at most
    ``fan_in`` runs and about ``run_rows`` entries. It checks that matching digests also match on
    length and an independent checksum, and fails on a collision rather than drop a distinct text.

    Null text is treated as empty, and long texts are hashed in full. Rows with duplicate ids are
    counted and returned individually. Null ids are dropped. Empty input returns an empty DataFrame.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the id order and is its own inverse, so it also maps ranks back to ids.
    apply_keep_order = col if keep == "smallest" else bitwise_not
    text = coalesce("text", lit(""))
    digests = (
        drop_null_ids(docs)
        .select(*document_columns())
        .select(
            "doc_id",
            unhex(sha2(text, 256)).alias("digest"),
            octet_length(text).alias("size"),
            xxhash64(text).alias("checksum"),
        )
    )
    # The file row index distinguishes identical rows and is stable across task retries.
    salt = xxhash64("doc_id", "_metadata.row_index")
    digests = materialize(digests, "digests").withColumn("salt", salt)
    min_lanes = max(
        math.ceil(digests.count() / run_rows),
        get_shuffle_partitions(docs.sparkSession),
        2,
    )
    duplicate_groups = _tree_merge_digests(
        digests.withColumn("rank", apply_keep_order("doc_id")), min_lanes, fan_in
    )
    keep_id = coalesce(apply_keep_order("rank"), "doc_id")
    return spread_join(digests, duplicate_groups, ["digest"], "salt", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _tree_merge_digests(digests: DataFrame, min_lanes: int, fan_in: int) -> DataFrame:
    """Return ``(digest, rank, rows)`` for each duplicated text, with its minimum rank."""
    num_rounds = math.ceil(math.log(min_lanes, fan_in))
    radix = min(fan_in, math.ceil(min_lanes ** (1 / num_rounds)))
    bucketed = digests.withColumn("lane", pmod("salt", lit(radix**num_rounds)))

    def exchange_runs(df: DataFrame, extract_entries, place_value: int) -> DataFrame:
        return df.groupBy("lane").applyInArrow(
            lambda key, rows: _partition_run(
                _merged(extract_entries(rows)), key[0].as_py(), place_value, radix
            ),
            _RUNS_SCHEMA,
        )

    runs = exchange_runs(bucketed.drop("doc_id", "salt"), _build_leaf_entries, 1)
    for level in range(1, num_rounds):
        runs = exchange_runs(runs, _unpack_run_entries, radix**level)
    return runs.groupBy("lane").applyInArrow(
        _build_duplicate_groups, "digest binary, rank bigint, rows bigint"
    )


def _build_leaf_entries(rows: pa.Table) -> np.ndarray:
    entries = np.ones(len(rows), _ENTRY_DTYPE)
    entries["digest"] = unpack_column(rows["digest"], "S32")[0]
    for name in ("size", "checksum", "rank"):
        entries[name] = rows[name].to_numpy()
    return entries


def _unpack_run_entries(runs: pa.Table) -> np.ndarray:
    return unpack_column(runs["run"], _ENTRY_DTYPE)[0]


def _merged(entries: np.ndarray) -> np.ndarray:
    """Merge into one sorted run with one entry per text. The stable sort exploits presorted runs."""
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    group_starts = find_run_offsets(entries["digest"])[:-1]
    if (
        len(find_run_offsets(entries["digest"], entries["size"], entries["checksum"]))
        != len(group_starts) + 1
    ):
        raise ValueError("different texts share a SHA-256 digest")
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["rows"] = np.add.reduceat(entries["rows"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, lane: int, place_value: int, radix: int
) -> pa.Table:
    """Range-partition a run by digest across lanes that differ only in the digit at ``place_value``."""
    digest_prefixes = (
        np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
    )
    digits = (digest_prefixes * place_value * radix >> 32) % radix
    offsets = find_run_offsets(digits)
    target_lanes = (
        lane + (digits[offsets[:-1]] - lane // place_value % radix) * place_value
    )
    return pa.table({"lane": target_lanes, "run": pack_binary_column(run, offsets)})


def _build_duplicate_groups(runs: pa.Table) -> pa.Table:
    merged = _merged(_unpack_run_entries(runs))
    groups = merged[merged["rows"] > 1]
    digests = pack_binary_column(groups["digest"], np.arange(len(groups) + 1))
    return pa.table({"digest": digests, "rank": groups["rank"], "rows": groups["rows"]})

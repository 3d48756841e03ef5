"""Multi-pass corpus processing that shuffles the text only once.

Documents are hash-partitioned into blocks by id. One pass sends each block's keys to the shards
that own them, and the next pass cogroups each block with the shards' responses.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from lessonledger.llm.batches import configure_arrow_batch_size
from lessonledger.sizing import get_shuffle_partitions

# Target text size per block. A task needs about 20 times this much memory to process a block.
BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks, each with a stable row order across passes."""

    rows: DataFrame
    count: int

    def block_of(self, id_col: str) -> Column:
        """Return the block id for each document id in ``id_col``."""
        return _assign_block_id(id_col, self.count)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda docs: func(_sort_documents(docs)), schema
        )

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the documents with ``responses`` on ``block`` and apply ``func`` per block."""
        # Both sides share lineage, so re-alias the columns to avoid self-join ambiguity.
        aliased_df = self.rows.toDF(*self.rows.columns)
        cogrouped = aliased_df.groupBy("block").cogroup(
            group_by_index(responses, "block")
        )
        return cogrouped.applyInArrow(
            lambda docs, block_responses: func(_sort_documents(docs), block_responses),
            schema,
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, extra_cols: Sequence[Column] = ()
) -> DocumentBlocks:
    """Partition documents into blocks of about ``block_bytes``. Triggers a scan to measure them.

    Rows with the same id are co-located. Null ids may be common, so those rows are partitioned by
    text hash to avoid skew.
    """
    configure_arrow_batch_size(docs.sparkSession)
    df = docs.select(*document_columns(), *extra_cols)
    (total_bytes,) = df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()
    num_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes),
        get_shuffle_partitions(docs.sparkSession),
    )
    block_id = _assign_block_id(coalesce("doc_id", xxhash64("text")), num_blocks)
    return DocumentBlocks(
        repartition_by_index(df.withColumn("block", block_id), "block"), num_blocks
    )


def group_by_index(df: DataFrame, column: str) -> GroupedData:
    """Group rows by a zero-based index column, such as a block or shard id."""
    return repartition_by_index(df, column).groupBy(column)


def document_columns() -> tuple[Column, Column]:
    """Return ``doc_id`` and ``text`` cast to the types the operators expect."""
    return col("doc_id").cast("bigint"), col("text").cast("string")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since they cannot be ranked or referenced."""
    return docs.filter(col("doc_id").isNotNull())


def get_block_id(docs: pa.Table) -> int:
    """Return the id of the block being processed."""
    return docs["block"][0].as_py()


def repartition_by_index(df: DataFrame, column: str) -> DataFrame:
    """Assign groups to partitions round-robin by index. Hashing would distribute them unevenly."""
    indexed_df = df.withColumn(column, col(column).cast("int"))
    return indexed_df.repartitionById(get_shuffle_partitions(df.sparkSession), column)


def _assign_block_id(id_col: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(num_blocks))


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])

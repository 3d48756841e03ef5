"""Cleaning stages that wrap the corpus operators, each taking and returning a documents DataFrame.

Each stage returns exactly ``DOCUMENT_COLUMNS`` and drops any other column. Nulls in ``lang``,
``source`` and ``n_chars`` pass through, long texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when

from lessonledger.llm.exact_dedup import find_exact_duplicates
from lessonledger.llm.jaccard_join import cluster_near_duplicates
from lessonledger.llm.quality_classifier import classify, train_classifier
from lessonledger.llm.suffix_dedup import remove_repeated_passages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Keep rows accepted by a classifier trained on the input. Null and blank texts are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        classify(docs, train_classifier(docs)).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (only one if several tie).

    Null text is treated as empty text. Rows with a null id are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    key_cols = ["doc_id", "text_sha256"]
    retained_keys = (
        find_exact_duplicates(docs, keep="largest")
        .filter("kept")
        .select(*key_cols)
        .distinct()
    )
    digest = sha2(coalesce(col("text").cast("string"), lit("")), 256)
    retained_df = _filter_by_keys(docs.withColumn("text_sha256", digest), retained_keys)
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*DOCUMENT_COLUMNS)
    )
    return (
        retained_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster.

    Null and blank texts match nothing and are kept. Rows with a null id are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    representative_ids = (
        cluster_near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    return _filter_by_keys(docs, representative_ids)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove long passages that also occur in an earlier document, and update ``n_chars``.

    Rows with a null id or with every word removed are dropped. Null and blank texts are unchanged.
    """
    deduped_df = remove_repeated_passages(docs, carry=("lang", "source", "n_chars"))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def _filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``keys``, using a shuffle hash join to avoid sorting the texts."""
    return docs.join(keys.hint("shuffle_hash"), keys.columns, "semi")

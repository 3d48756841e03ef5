"""Data skew tests: null IDs, duplicates and near duplicates must not overload a single task.

In each test the skewed rows make up at least a third of the corpus.
"""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from lessonledger.llm.blocks import partition_into_blocks
from lessonledger.llm.encoding import encode
from lessonledger.llm.exact_dedup import find_exact_duplicates
from lessonledger.llm.jaccard_join import cluster_near_duplicates
from tests.llm.corpora import documents, generate_prose
from tests.support.frames import row_multiset, settings


@pytest.fixture
def groupings(monkeypatch):
    """Record the ``GroupedData`` of every ``applyInArrow`` call, in planning order."""
    recorded = []
    original_apply = GroupedData.applyInArrow

    def record_and_apply(grouped_data, func, schema):
        recorded.append(grouped_data)
        return original_apply(grouped_data, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_and_apply)
    return recorded


def largest(grouped_data):
    return grouped_data.count().agg(F.max("count")).first()[0]


def test_null_ids_are_distributed_across_blocks(spark):
    corpus = [(n if n % 3 else None, f"text {n}") for n in range(3000)]
    blocks = partition_into_blocks(documents(spark, corpus), 2500)
    assert largest(blocks.rows.groupBy("block")) < 1.5 * len(corpus) / blocks.count


def test_exact_dedup_distributes_hot_key_across_groups(spark, groupings):
    corpus = [(n, f"text {n}") if n % 3 else (0, "again") for n in range(3000)]
    result_df = find_exact_duplicates(documents(spark, corpus), run_rows=200)
    assert row_multiset(result_df.select("keep_id", "group_size")) == Counter(
        (n, 1 if n else 1000) for n, _ in corpus
    )
    assert largest(groupings[0]) < 300


def test_duplicated_long_document_is_reassembled_once(
    spark, vocabulary, tiktoken_ids, groupings
):
    corpus = [(7, generate_prose("sent", 60))] * 200 + [
        (None, generate_prose("sent", 60))
    ] * 100
    assert row_multiset(
        encode(documents(spark, corpus), vocabulary, 100, 20)
    ) == Counter(
        (doc_id, np.array(tiktoken_ids(text), "<u4").tobytes())
        for doc_id, text in corpus
    )
    assert largest(groupings[0]) < 10


def test_leader_replication_is_bounded_for_large_cluster(spark, groupings):
    corpus = [(n, f"{generate_prose('family', 80)} end{n}") for n in range(400)]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = cluster_near_duplicates(documents(spark, corpus), tree_tokens=3000)
        assert row_multiset(result_df.select("component_id")) == {(0,): len(corpus)}
        group_sizes_df = next(
            g.count() for g in groupings if "leader" in g.count().columns
        )
        assert 2 < group_sizes_df.count() <= 16

"""Recomputed tasks must be consistent with the shuffle output that survives an executor loss."""

import pytest

from lessonledger.llm.encoding import encode
from lessonledger.llm.exact_dedup import find_exact_duplicates
from lessonledger.llm.language_model import score, train_language_model
from lessonledger.llm.packing import tokenize_into_pieces, assign_to_sequences
from lessonledger.llm.substring_dedup import remove_repeated_windows
from lessonledger.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import documents, edge_case_rows, duplicate_and_null_id_rows
from tests.llm.test_repeats import make_overlapping_texts
from tests.support.frames import NO_BROADCAST, settings

OPERATORS = {
    "scores": lambda docs, _: score(docs, train_language_model(docs, rounds=1)),
    "passages": lambda docs, _: remove_repeated_passages(docs, 9),
    "relayed windows": lambda docs, _: remove_repeated_windows(docs, block_bytes=4000),
    "copies": lambda docs, _: find_exact_duplicates(docs, fan_in=3),
    "ids": lambda docs, vocabulary: encode(docs, vocabulary, 200, 20),
    "pieces": lambda docs, vocabulary: assign_to_sequences(
        tokenize_into_pieces(docs, vocabulary, 1, 64), 64
    ),
}
NO_COALESCE_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, tmp_path, vocabulary, name
):
    corpus = documents(
        spark,
        make_overlapping_texts() + edge_case_rows() + duplicate_and_null_id_rows(),
    )
    corpus.repartition(6).write.parquet(f"{tmp_path}/docs")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def count_map_outputs():
        shuffle_ids = map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
        return {
            shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    with settings(spark, NO_COALESCE_CONF):
        result = OPERATORS[name](spark.read.parquet(f"{tmp_path}/docs"), vocabulary)
        prior_shuffles = count_map_outputs()
        expected = sorted(map(repr, result.collect()))
        new_shuffles = {
            shuffle_id: num_tasks
            for shuffle_id, num_tasks in count_map_outputs().items()
            if shuffle_id not in prior_shuffles
        }
        for shuffle_id, num_tasks in new_shuffles.items():
            for map_index in range(0, num_tasks, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        counts_after_loss = count_map_outputs()
        assert sorted(map(repr, result.collect())) == expected
    assert any(
        count_map_outputs()[shuffle_id] > counts_after_loss[shuffle_id]
        for shuffle_id in new_shuffles
    )

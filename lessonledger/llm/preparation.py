"""Resumable job that converts raw documents into training sequences, checkpointing each step.

Each step writes a table to its own output subfolder, then commits the table's name and lineage.
Steps whose lineage is unchanged are skipped, so an interrupted job resumes where it stopped, and
changing the tokenizer or window reruns only the packing step.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lessonledger.llm import stages
from lessonledger.llm.byte_pairs import BpeVocabulary
from lessonledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
)
from lessonledger.sources.filesystem import (
    write_commit,
    read_latest_commit,
    qualified_path,
    get_path_version,
)
from lessonledger.sources.logs import generate_run_id
from lessonledger.sources.tables import write_table

logger = logging.getLogger(__name__)


class StepResult(NamedTuple):
    """The path and row count of a step's output table."""

    path: str
    rows: int


def prepare_corpus(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    vocabulary: BpeVocabulary,
    end_id: int,
    window: int = 2048,
) -> dict[str, StepResult]:
    """Clean and pack the Parquet table at ``input_path``, and return each step's result by name.

    The table must contain ``stages.DOCUMENT_COLUMNS``; see that module for edge-case handling.
    ``end_id`` is both the end-of-document and the padding token. Tables superseded by a later run
    are not deleted. Concurrent jobs must not write to the same output folder.
    """

    def pack_documents(docs: DataFrame) -> DataFrame:
        return assemble_sequences(
            assign_to_sequences(
                tokenize_into_pieces(docs, vocabulary, end_id, window), window
            ),
            window,
            end_id,
        )

    steps = (
        ("accepted", stages.drop_low_quality, []),
        ("without_copies", stages.drop_exact_copies, []),
        ("without_near_copies", stages.drop_near_copies, []),
        ("without_repeats", stages.cut_repeated_passages, []),
        ("sequences", pack_documents, [vocabulary.version, end_id, window]),
    )
    source_path = qualified_path(spark, input_path)
    input_version = get_path_version(spark, input_path)
    output_path = qualified_path(spark, output_path)
    results = {}
    for name, transform, settings in steps:
        results[name] = _materialize_step(
            spark,
            transform,
            source_path,
            f"{output_path}/{name}",
            [input_version, *settings],
        )
        source_path = results[name].path
    return results


def _materialize_step(
    spark: SparkSession,
    transform: Callable[[DataFrame], DataFrame],
    source_path: str,
    folder: str,
    settings: list,
) -> StepResult:
    """Return the step's result, recomputing it unless the committed source and settings match."""
    commit = read_latest_commit(spark, folder)
    lineage = [source_path, *settings]
    if commit.get("made_from") != lineage:
        logger.info("writing %s", folder)
        table_name = generate_run_id()
        row_count = write_table(
            transform(spark.read.parquet(source_path)), f"{folder}/{table_name}"
        ).count()
        write_commit(
            spark,
            folder,
            commit := {"made_from": lineage, "table": table_name, "rows": row_count},
        )
    return StepResult(f"{folder}/{commit['table']}", commit["rows"])

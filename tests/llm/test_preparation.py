"""Tests for the corpus preparation job's output sequences and rerun behaviour."""

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lessonledger.llm import stages
from lessonledger.llm.__main__ import main
from lessonledger.llm.preparation import prepare_corpus
from tests.llm.corpora import documents, generate_prose
from tests.support.frames import rows

EOS_TOKEN_ID = 50256
CLEANING_STEPS = (
    "drop_low_quality",
    "drop_exact_copies",
    "drop_near_copies",
    "cut_repeated_passages",
)


def test_cli_writes_clean_documents_as_sequences(spark, tmp_path, tiktoken_ids, capsys):
    clean_rows = [(n, generate_prose(n, 60)) for n in range(1, 30)]
    dirty_rows = [(0, clean_rows[0][1]), (50, f"{clean_rows[1][1]} More."), (51, None)]
    documents(spark, clean_rows + dirty_rows).write.parquet(f"{tmp_path}/documents")
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    main(
        [
            f"{tmp_path}/documents",
            f"{tmp_path}/out",
            "--tokenizer",
            tokenizer_path,
            f"--end-id={EOS_TOKEN_ID}",
        ]
    )

    *cleaning_results, (_, _, output_path) = (
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert [int(count) for _, count, _ in cleaning_results] == [31, 30, 29, 29]
    actual = Counter(
        tuple(np.frombuffer(ids, "<u4")[start:end])
        for _, n_tokens, offsets, ids in rows(spark.read.parquet(output_path))
        for start, end in pairwise([*offsets, n_tokens])
    )
    assert actual == Counter(
        (*tiktoken_ids(text), EOS_TOKEN_ID) for _, text in clean_rows
    )


def test_rerun_executes_only_incomplete_or_stale_steps(
    spark, tmp_path, vocabulary, monkeypatch
):
    source_path = f"{tmp_path}/documents"
    executed_steps = []
    steps_to_fail = {"drop_near_copies"}

    def make_stub_step(name):
        def step(docs_df):
            executed_steps.append(name)
            if name in steps_to_fail:
                steps_to_fail.remove(name)
                raise InterruptedError
            return docs_df

        return step

    def run(window=64):
        executed_steps.clear()
        return prepare_corpus(
            spark, source_path, f"{tmp_path}/out", vocabulary, EOS_TOKEN_ID, window
        )

    for name in CLEANING_STEPS:
        monkeypatch.setattr(stages, name, make_stub_step(name))
    documents(spark, [(1, generate_prose(1, 60))]).write.parquet(source_path)
    with pytest.raises(InterruptedError):
        run()
    outputs = run()
    assert tuple(executed_steps) == CLEANING_STEPS[2:]
    assert run() == outputs and not executed_steps
    assert (
        run(window=32)["sequences"].rows > outputs["sequences"].rows
        and not executed_steps
    )

    documents(spark, [(2, generate_prose(2, 60))]).write.mode("append").parquet(
        source_path
    )
    assert run()["accepted"].rows == 2 and tuple(executed_steps) == CLEANING_STEPS

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from lessonledger.llm.byte_pairs import read_vocabulary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def tiktoken_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

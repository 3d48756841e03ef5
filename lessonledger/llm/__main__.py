"""Clean a table of documents and pack it into training sequences. Run it again to resume."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from lessonledger.llm.byte_pairs import read_vocabulary
from lessonledger.llm.preparation import prepare_corpus
from lessonledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print each step's name, row count and output path."""
    parser = argparse.ArgumentParser("python -m lessonledger.llm", description=__doc__)
    parser.add_argument("documents", help="a Parquet table of documents")
    parser.add_argument("output", help="the folder that keeps every step's table")
    parser.add_argument(
        "--tokenizer",
        type=Path,
        required=True,
        help="a .tiktoken or .json byte-level BPE file",
    )
    parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    parser.add_argument("--window", type=int, default=2048, help="tokens in a sequence")
    args = parser.parse_args(argv)
    if args.window < 1 or not 0 <= args.end_id < 2**32:
        parser.error(
            "the window must be positive, and the end id an unsigned 32-bit integer"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lessonledger").setLevel(logging.INFO)
    vocabulary = read_vocabulary(args.tokenizer.name, str(args.tokenizer.parent))
    results = prepare_corpus(
        build_session(),
        args.documents,
        args.output,
        vocabulary,
        args.end_id,
        args.window,
    )
    for name, result in results.items():
        print(name, result.rows, result.path, sep="\t")


if __name__ == "__main__":
    main()

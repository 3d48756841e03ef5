"""Train a neural language model on a full corpus and score documents with it.

A text is tokenised into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network has one symbol for EOS, one for each of the most frequent words, and one shared by all rare
words. The rare symbol's probability is split by word count with add-0.5 smoothing, reserving a
pseudo-count of 0.5 for unseen words. Token probabilities therefore sum to one, while the network
has a fixed size and the vocabulary, which grows with the corpus, remains a distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, pmod, xxhash64

from lessonledger.llm.arrays import unpack_column, pack_binary_column, sum_segments
from lessonledger.llm.batches import rebatch_by_bytes, map_batches
from lessonledger.llm.blocks import (
    BLOCK_BYTES,
    get_block_id,
    partition_into_blocks,
    document_columns,
)
from lessonledger.llm.log_bilinear import LogBilinearModel, ModelShape
from lessonledger.llm.words import WordBatch
from lessonledger.sources.filesystem import write_commit, read_latest_commit
from lessonledger.sources.logs import generate_run_id
from lessonledger.sources.scratch import materialize
from lessonledger.sources.tables import write_table

_END, _RARE, _FIRST_WORD = range(3)
_SMOOTHING = 0.5
_WEIGHTS_PER_ROW = 1024
_WORD_COUNTS_SCHEMA = "word binary, count bigint"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` maps each ``word`` (UTF-8 bytes) to its ``count``."""

    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    common_words: pa.Array
    network: LogBilinearModel


def train_language_model(
    docs: DataFrame, shape: ModelShape = ModelShape(), rounds: int = 3
) -> LanguageModel:
    """Count all tokens, then train the network for one epoch.

    Documents are hashed into ``rounds`` shards, one per round. In each round, every task trains a
    replica on its partition, and the replicas are averaged, weighted by token count. Null text is
    treated as empty and yields only EOS. All rows are used regardless of id. On empty input, the
    model assigns equal probability to EOS and the unseen word.
    """
    corpus_df = docs.select(*document_columns())
    partial_counts_df = map_batches(
        corpus_df.select("text"), _count_words, _WORD_COUNTS_SCHEMA
    )
    vocabulary = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    num_docs = corpus_df.count()
    vocab_size, num_words = vocabulary.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    sorted_vocab_df = vocabulary.orderBy(desc("count"), "word")
    top_words = sorted_vocab_df.limit(shape.symbols - _FIRST_WORD).toArrow()

    smoothed_counts = np.zeros(shape.symbols)
    smoothed_counts[_FIRST_WORD : _FIRST_WORD + len(top_words)] = (
        top_words["count"].to_numpy() + _SMOOTHING
    )
    smoothed_counts[_RARE] = (
        num_words + _SMOOTHING * (vocab_size + 1) - smoothed_counts.sum()
    )
    smoothed_counts[_END] = num_docs + _SMOOTHING
    network = LogBilinearModel(shape, smoothed_counts / smoothed_counts.sum())
    common_words = top_words["word"].combine_chunks()
    for round_index in range(rounds):
        shard_df = corpus_df.filter(
            pmod(xxhash64("doc_id"), lit(rounds)) == round_index
        )
        network = _train_round(
            shard_df.select("text"), common_words, network, round_index
        )
    return LanguageModel(
        vocabulary,
        num_docs,
        num_words + num_docs,
        vocab_size + (num_docs > 0),
        common_words,
        network,
    )


def score(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

    ``score`` is the log10 probability of the text, ``base_score`` is its smoothed unigram baseline,
    and ``n_known`` counts its tokens that were seen in training. Words are deduplicated per block
    before the vocabulary join, which avoids hot keys without broadcasting the vocabulary.

    Null or empty text counts as one token, and long text is not truncated. Rows with null or
    duplicate ids are scored normally. Empty input produces empty output.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    word_counts_df = blocks.map(_get_distinct_words, "block bigint, word binary").join(
        model.vocabulary, "word"
    )
    common_words = model.common_words
    network = model.network
    eos_count = model.texts
    total_mass = model.tokens + _SMOOTHING * (model.distinct_tokens + 1)
    rare_mass = (
        (eos_count + _SMOOTHING)
        * network.frequencies[_RARE]
        / network.frequencies[_END]
    )

    def score_block(block: pa.Table, word_counts: pa.Table) -> pa.Table:
        tokens = _TokenBatch(block["text"])
        counts = tokens.look_up(
            word_counts["word"],
            word_counts["count"].to_numpy(),
            missing=0,
            end=eos_count,
        )
        contexts, symbols = tokens.examples(common_words, network.shape.context)
        log_counts = np.log10(counts + _SMOOTHING)
        log_probs = network.log_probabilities(contexts, symbols) / np.log(10)
        log_probs += (symbols == _RARE) * (log_counts - np.log10(rare_mass))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": sum_segments(counts > 0, tokens.offsets),
                "base_score": sum_segments(
                    log_counts - np.log10(total_mass), tokens.offsets, np.float64
                ),
                "score": sum_segments(log_probs, tokens.offsets, np.float64),
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return blocks.map_with(word_counts_df, score_block, schema)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the model as the latest version in ``folder``.

    An unsaved model's vocabulary is only available for the lifetime of this process.
    """
    table_name = generate_run_id()
    write_table(model.vocabulary, f"{folder}/{table_name}")
    commit = {
        "vocabulary": table_name,
        "counts": [model.texts, model.tokens, model.distinct_tokens],
        "common_words": [word.hex() for word in model.common_words.to_pylist()],
        "shape": model.network.shape._asdict(),
        "frequencies": model.network.frequencies.tolist(),
        "weights": model.network.weights.tolist(),
    }
    write_commit(spark, folder, commit)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model from ``folder``. The vocabulary is read lazily from its saved table."""
    if not (commit := read_latest_commit(spark, folder)):
        raise FileNotFoundError(f"no language model is saved in {folder}")
    vocabulary = spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(
        f"{folder}/{commit['vocabulary']}"
    )
    common_words = pa.array(map(bytes.fromhex, commit["common_words"]), pa.binary())
    frequencies = np.array(commit["frequencies"])
    weights = np.array(commit["weights"])
    network = LogBilinearModel(ModelShape(**commit["shape"]), frequencies, weights)
    return LanguageModel(vocabulary, *commit["counts"], common_words, network)


class _TokenBatch:
    """A batch of tokenised texts. The tokens of text ``t`` start at ``offsets[t]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = WordBatch(pc.ascii_lower(texts))
        encoded = words.strings().view(pa.binary()).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self._word_ends = words.offsets[1:]
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def look_up(self, words, values: np.ndarray, missing: int, end: int) -> np.ndarray:
        """Map tokens to ``values``, using ``missing`` if not in ``words`` and ``end`` for EOS."""
        indices = pc.index_in(self.distinct, words).fill_null(-1).to_numpy()
        word_values = np.insert(values, len(values), missing)[indices][self.codes]
        return np.insert(word_values, self._word_ends, end)

    def examples(
        self, common_words: pa.Array, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (most recent first, EOS-padded) and target symbol."""
        word_ids = np.arange(
            _FIRST_WORD, _FIRST_WORD + len(common_words), dtype=np.int32
        )
        symbols = self.look_up(common_words, word_ids, missing=_RARE, end=_END)
        contexts = np.empty((len(symbols), context_size), np.int32)
        shifted = symbols
        for position in range(context_size):
            shifted = np.roll(shifted, 1)
            shifted[self.offsets[:-1]] = _END
            contexts[:, position] = shifted
        return contexts, symbols


def _count_words(batch: pa.RecordBatch) -> dict:
    tokens = _TokenBatch(batch["text"])
    return {"word": tokens.distinct, "count": np.bincount(tokens.codes)}


def _get_distinct_words(block: pa.Table) -> pa.Table:
    words = _TokenBatch(block["text"]).distinct
    return pa.table({"block": np.full(len(words), get_block_id(block)), "word": words})


def _train_round(
    texts_df: DataFrame,
    common_words: pa.Array,
    initial_network: LogBilinearModel,
    seed: int,
) -> LogBilinearModel:
    """Train one replica per task and average their weights in chunks on the executors."""
    shape = initial_network.shape
    frequencies = initial_network.frequencies
    weights = initial_network.weights
    chunk_offsets = np.append(
        np.arange(0, len(weights), _WEIGHTS_PER_ROW), len(weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinearModel(shape, frequencies, weights)
        num_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in rebatch_by_bytes(batches):
            contexts, symbols = _TokenBatch(batch["text"]).examples(
                common_words, shape.context
            )
            network.learn(contexts, symbols, rng)
            num_tokens += len(symbols)
        if num_tokens:
            chunk_ids = np.arange(len(chunk_offsets) - 1)
            columns = [
                chunk_ids,
                np.full(len(chunk_ids), num_tokens),
                pack_binary_column(network.weights, chunk_offsets),
            ]
            yield pa.record_batch(columns, ["part", "tokens", "weights"])

    replicas_df = texts_df.mapInArrow(
        train_partition, "part bigint, tokens bigint, weights binary"
    )
    averaged_df = replicas_df.groupBy("part").applyInArrow(
        _average_model_weights, "part bigint, weights binary"
    )
    averaged_weights = unpack_column(
        averaged_df.toArrow().sort_by("part")["weights"], np.float32
    )[0]
    return (
        LogBilinearModel(shape, frequencies, averaged_weights)
        if len(averaged_weights)
        else initial_network
    )


def _average_model_weights(
    key: tuple[pa.Scalar, ...], copies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum = total_tokens = 0
    for batch in copies:
        token_counts = batch["tokens"].to_numpy()
        weighted_sum += token_counts @ unpack_column(batch["weights"], np.float32)[
            0
        ].reshape(len(batch), -1)
        total_tokens += token_counts.sum()
    yield pa.record_batch(
        {
            "part": key,
            "weights": [(weighted_sum / total_tokens).astype(np.float32).tobytes()],
        }
    )

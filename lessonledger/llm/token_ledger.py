"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A batch never recounts the corpus. It tokenises only its input texts, records the difference from
the stored counts for those documents, and adds that difference to the latest totals::

    attempts/<name>/deltas/    one signed row per changed document and group
    attempts/<name>/totals/    the totals after that batch
    commits/attempt=<name>/    single-row commit marker, written last
    streams/<name>/            streaming checkpoint

Readers see only committed attempts, so a partially written batch never affects results. Writes are
idempotent by batch id. A ledger supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lessonledger.llm.batches import map_batches
from lessonledger.llm.blocks import drop_null_ids
from lessonledger.llm.byte_pairs import BpeVocabulary
from lessonledger.llm.encoding import sanitize_text
from lessonledger.sources.scratch import materialize
from lessonledger.sources.tables import read_or_empty
from lessonledger.streaming.sinks import start_stream

_GROUP = ("source", "lang", "tokenizer")
# ``checksum`` is the sum of a document's text hashes, used for change detection.
_MEASURES = ("documents", "tokens", "bytes", "checksum")
_CHECKSUM = "decimal(38,0)"
_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, bytes bigint"
_DELTAS = f"doc_id bigint, {_TOTALS}, checksum {_CHECKSUM}"


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger stored in a directory, which need not exist before the first batch.

    Documents have ``doc_id``, ``text``, ``source`` and ``lang``. A null text has no tokens, long
    texts are not truncated, and a null source or language forms its own group. Rows that share an
    id within a batch are all counted, and are replaced or deleted together. Rows with a null id are
    dropped. An empty batch is committed as a no-op, but an empty snapshot deletes all documents.
    """

    spark: SparkSession
    path: str

    def upsert(self, batch_id: str, docs: DataFrame, vocabulary: BpeVocabulary) -> bool:
        """Upsert documents for one tokenizer. Return False if the batch is already committed."""
        if self.has(batch_id):
            return False
        counts = materialize(
            count_tokens(drop_null_ids(docs), vocabulary), "token-counts"
        )
        replaced = self.deltas().join(counts, ["doc_id", "tokenizer"], "semi")
        self._commit(batch_id, counts.unionByName(_negate_deltas(replaced)))
        return True

    def delete(self, batch_id: str, docs: DataFrame) -> bool:
        """Delete documents by id across all tokenizers. Return False if already committed."""
        if self.has(batch_id):
            return False
        existing = self.deltas().join(docs.select("doc_id"), "doc_id", "semi")
        self._commit(batch_id, _negate_deltas(existing))
        return True

    def apply(
        self, batch_id: str, changes: DataFrame, vocabulary: BpeVocabulary
    ) -> bool:
        """Apply CDC inserts, updates and deletes atomically. Return False if already committed.

        A change is a document with a ``revision``, such as a timestamp, and a ``deleted`` flag
        (null means false). Within a batch, only each document's highest revision applies. Null
        sorts lowest, and deletes win ties. A later batch overrides an earlier one regardless of
        revision, so the feed must deliver each document's changes in order.
        """
        if self.has(batch_id):
            return False
        deleted = col("deleted").eqNullSafe(True).alias("deleted")
        state = struct("revision", deleted).alias("state")
        counts = materialize(
            count_tokens(drop_null_ids(changes), vocabulary, [state]), "token-counts"
        )
        latest = counts.groupBy("doc_id").agg(F.max("state").alias("state"))
        upserts = counts.join(latest, latest.columns, "semi").filter(
            "NOT state.deleted"
        )
        is_replaced = col("state.deleted") | (col("tokenizer") == vocabulary.version)
        replaced = self.deltas().join(latest, "doc_id").filter(is_replaced)
        self._commit(batch_id, upserts.unionByName(_negate_deltas(replaced)))
        return True

    def follow(
        self,
        name: str,
        changes: DataFrame,
        vocabulary: BpeVocabulary,
        every: str | None = None,
    ) -> StreamingQuery:
        """Run :meth:`apply` on each micro-batch, resuming from the checkpoint for ``name``.

        A micro-batch replayed after a crash is applied exactly once. The stream stops once it has
        caught up, unless a trigger interval such as ``every="5 minutes"`` keeps it running.
        """

        def process_batch(batch: DataFrame, epoch_id: int) -> None:
            ledger = TokenLedger(batch.sparkSession, self.path)
            ledger.apply(f"stream {name}, batch {epoch_id}", batch, vocabulary)

        return start_stream(
            changes, process_batch, f"{self.path}/streams/{name}", every
        )

    def sync(
        self, batch_id: str, snapshot: DataFrame, vocabulary: BpeVocabulary
    ) -> bool:
        """Sync one tokenizer's counts with a full snapshot. Return False if already committed.

        A single commit inserts new documents, updates changed ones and deletes missing ones.
        Unchanged documents are only hashed, and no text is shuffled as long as Spark can broadcast
        the changed ids. If most documents are new, :meth:`upsert` is cheaper.
        """
        if self.has(batch_id):
            return False
        docs = _add_text_metrics(drop_null_ids(snapshot))
        metrics = docs.drop("text")
        reversals = _negate_deltas(
            self.deltas().filter(col("tokenizer") == vocabulary.version)
        )
        diff = _aggregate_deltas(
            metrics.union(reversals.select(metrics.columns)), "doc_id", "source", "lang"
        )
        changed_ids = materialize(diff.select("doc_id").distinct(), "changed-ids")
        counts = count_tokens(docs.join(changed_ids, "doc_id", "semi"), vocabulary)
        self._commit(
            batch_id, counts.unionByName(reversals.join(changed_ids, "doc_id", "semi"))
        )
        return True

    def consolidate(self, batch_id: str) -> bool:
        """Compact all deltas into an opening balance. Return False if already committed.

        Totals are unchanged. Later batches read the balance instead of the full history, whose
        directories are left in place.
        """
        if self.has(batch_id):
            return False
        self._commit(batch_id, self.deltas(), opening=True)
        return True

    def has(self, batch_id: str) -> bool:
        """Return whether a batch has been committed."""
        return not self._commits().filter(col("batch_id") == batch_id).isEmpty()

    def totals(self) -> DataFrame:
        """Return ``documents``, ``tokens`` and ``bytes`` for each non-empty group."""
        return self._read(self._attempts()[-1:], "totals", _TOTALS)

    def deltas(self) -> DataFrame:
        """Return the last opening balance and later deltas, which sum to each document's counts."""
        return self._read(self._attempts(), "deltas", _DELTAS)

    def _commit(self, batch_id: str, changes: DataFrame, opening: bool = False) -> None:
        attempt = uuid.uuid4().hex
        prior_attempts = [] if opening else self._attempts()
        _aggregate_deltas(changes, "doc_id", *_GROUP).write.parquet(
            self._table(attempt, "deltas")
        )
        deltas = self._read([attempt], "deltas", _DELTAS).drop("doc_id", "checksum")
        totals = _aggregate_deltas(
            deltas.unionByName(self._read(prior_attempts[-1:], "totals", _TOTALS)),
            *_GROUP,
        )
        totals.write.parquet(self._table(attempt, "totals"))
        commit_marker = self.spark.range(1, numPartitions=1).select(
            lit(self._commits().count()).alias("number"),
            lit(batch_id).alias("batch_id"),
            lit(opening).alias("opening"),
        )
        commit_marker.write.parquet(f"{self.path}/commits/attempt={attempt}")

    def _commits(self) -> DataFrame:
        schema = "number int, batch_id string, opening boolean, attempt string"
        return read_or_empty(self.spark, f"{self.path}/commits", schema)

    def _attempts(self) -> list[str]:
        """Return committed attempt ids in order, starting at the latest opening balance."""
        commits = sorted(self._commits().collect())
        start = max((commit.number for commit in commits if commit.opening), default=0)
        return [commit.attempt for commit in commits if commit.number >= start]

    def _read(self, attempts: list[str], table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self._table(a, table) for a in attempts)
        )

    def _table(self, attempt: str, table: str) -> str:
        return f"{self.path}/attempts/{attempt}/{table}"


def count_tokens(
    docs: DataFrame, vocabulary: BpeVocabulary, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's token and byte counts as an insert delta, plus the ``carry`` columns."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        passthrough = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        return passthrough | {"tokens": np.diff(vocabulary.encode(batch["text"])[1])}

    texts = _add_text_metrics(docs, carry)
    schema = f"{texts.drop('text').schema.toDDL()}, tokens bigint"
    return map_batches(texts, count_batch, schema).withColumn(
        "tokenizer", lit(vocabulary.version)
    )


def _add_text_metrics(docs: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Sanitize each row's text and add the measures that do not need a tokenizer."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        *carry,
    )
    return texts.select(
        "*",
        lit(1).cast("bigint").alias("documents"),
        octet_length("text").cast("bigint").alias("bytes"),
        xxhash64("text").cast(_CHECKSUM).alias("checksum"),
    )


def _negate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.withColumns({name: -col(name) for name in _MEASURES})


def _aggregate_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the deltas per key, dropping keys whose measures all net to zero."""
    measures = [name for name in _MEASURES if name in deltas.columns]
    sums = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    return sums.filter(" OR ".join(f"{name} <> 0" for name in measures))

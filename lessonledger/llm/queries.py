"""Queries that run each corpus operator with production settings on the full ``documents`` table.

Queries whose output would be as large as the corpus return digests instead. Where a result can be
expressed in SQL, a DuckDB reference query is defined alongside, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2

from lessonledger.llm.byte_pairs import ID_TYPE, read_vocabulary
from lessonledger.llm.encoding import decode, encode
from lessonledger.llm.exact_dedup import find_exact_duplicates
from lessonledger.llm.host_rules import apply_host_rules
from lessonledger.llm.jaccard_join import cluster_near_duplicates
from lessonledger.llm.language_model import score, train_language_model
from lessonledger.llm.packing import tokenize_into_pieces, assign_to_sequences
from lessonledger.llm.quality_classifier import classify, train_classifier
from lessonledger.llm.substring_dedup import remove_repeated_windows
from lessonledger.llm.suffix_dedup import remove_repeated_passages
from lessonledger.llm.token_ledger import TokenLedger
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import table_path

SEQUENCE_TOKENS = 2048
EOD_TOKEN_ID = 1

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")

_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_windows_sql(width: int, text_expr: str = "text") -> str:
    """Build the CTEs ``split`` (each document's words) and ``windows`` (one row per word)."""
    lead_exprs = ", ".join(f"lead(word, {n}) OVER own" for n in range(1, width))
    return rf"""split AS (
    SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, concat_ws(' ', word, {lead_exprs}) AS phrase, place + {width - 1} <= n AS is_whole
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = read_vocabulary(_RANK_FILES[0])
    return decode(
        encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    evaluated_df = apply_host_rules(read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_rate"
    )


HOST_QUALITY_SQL = rf"""
WITH {_build_windows_sql(5)}, repeats AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE is_whole QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), measured AS (
    SELECT doc_id, source AS host, len(words) AS n_words, coalesce(text, '') AS whole,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        regexp_extract_all(whole, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines, len(lines) AS n_lines,
        n_lines - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words
    FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeats GROUP BY 1)
        USING (doc_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > word_chars OR 2 * n_dup_lines > n_lines AS failed
    FROM measured
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS f,
        sum(f) OVER () / sum(n) OVER () AS mean
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT sum(n * (f / n - mean) ** 2) - (count(*) - 1) * max(mean * (1 - mean)) AS excess,
        max(mean * (1 - mean)) * (sum(n) - sum(n * n) / sum(n) - count(*) + 1) AS most,
        if(excess > 0, least(greatest(most / excess - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT host, (f + mean * strength) / (n + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(host_rate <= 0.5, true) AS kept, host, host_rate
FROM judged LEFT JOIN rates USING (host)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_build_windows_sql(5, _LOWER_CASE_SQL)}, shingles AS (
    SELECT DISTINCT doc_id, phrase AS shingle FROM windows WHERE is_whole OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corpus into a new ledger and total its tokens by source, language and tokenizer."""
    docs = read_documents(spark, data_dir)
    ledger = TokenLedger(spark, scratch_path(spark, "token-ledger"))
    for vocabulary in map(read_vocabulary, _RANK_FILES):
        ledger.upsert(f"documents under {vocabulary.version}", docs, vocabulary)
    return ledger.totals()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences, replacing each piece's token ids with a checksum."""
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(docs, vocabulary, EOD_TOKEN_ID, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    manifest = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return assign_to_sequences(manifest, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on heuristic labels for the same corpus."""
    docs = read_documents(spark, data_dir)
    return classify(docs, train_classifier(docs)).select("doc_id", "quality", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document; return word counts and a text digest."""
    deduped_df = remove_repeated_windows(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_WINDOWS_SQL = f"""
WITH {_build_windows_sql(13)}, repeats AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place
    FROM (FROM windows WHERE is_whole QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM windows ANTI JOIN repeats USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

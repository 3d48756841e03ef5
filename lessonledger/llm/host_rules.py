"""Document quality rules and host-level blocking.

A host is blocked entirely if most of its documents fail the rules, since the rest are likely
low-quality documents that the rules missed. Failure rates are noisy for small hosts, so each rate
is shrunk towards a beta prior fitted on all hosts. All rules are native Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lessonledger.llm.words import WORD_PATTERN
from lessonledger.operators.joins import spread_join
from lessonledger.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"

_WINDOW_WORDS = 5
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class HostQualityRules:
    """Document quality thresholds and the smoothed failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: HostQualityRules = HostQualityRules(),
):
    """Return each row's :func:`compute_text_metrics`, failure flags, host status and ``kept`` flag.

    ``base_failed`` flags too few words or excessive repetition; ``failed`` also covers too many
    symbols or duplicate lines. A row is ``kept`` unless it failed or its host is blocked. For pages
    with URLs, pass ``F.try_parse_url(url, F.lit("HOST"))`` as ``host``.

    Null and empty texts have no words and fail; long texts are measured in full. Rows with a null
    host get only the document rules and a null ``host_rate``. Rows with null or duplicate ids are
    counted and returned individually. Empty input returns an empty DataFrame.
    """
    host = col(host) if isinstance(host, str) else host
    metrics = docs.select(
        col("doc_id").cast("bigint"),
        host.cast("string").alias("host"),
        inline(array(compute_text_metrics(col("text").cast("string")))),
    )
    base_failed = (col("n_words") < rules.min_words) | _exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | _exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars")
        | _exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    rule_results = materialize(metrics, "measures").withColumns(
        {"base_failed": base_failed, "failed": failed}
    )
    host_rates = estimate_host_failure_rates(rule_results).select("host", "host_rate")
    is_blocked = coalesce(col("host_rate") > rules.max_host_rate, lit(False))
    return spread_join(rule_results, host_rates, ["host"], "doc_id", "left").select(
        *rule_results.columns,
        "host_rate",
        is_blocked.alias("host_blocked"),
        (~col("failed") & ~is_blocked).alias("kept"),
    )


def estimate_host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return ``(host, documents, failures, host_rate)``, where ``host_rate`` is the posterior mean."""
    host_counts = (
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    posterior_mean = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_counts.withColumn("host_rate", posterior_mean)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(size(words) <= _WINDOW_WORDS, 0).otherwise(
                _let(_build_word_windows(words), _count_repeated_words)
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return _let(struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _build_word_windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + n) for n in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_windows, i + n)["window"] for n in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
        _let(
            _let(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in each lambda."""
    return get(transform(array(value), func), 0)


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and strength in documents.

    Uses the method of moments: the more overdispersed the rates, the weaker the prior.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, squared_failures, squared_sizes = (
        host_counts.agg(
            F.count("*"),
            F.sum(documents),
            F.sum(failures),
            F.sum(failures * failures / documents),
            F.sum(documents * documents),
        ).first()
    )
    if not num_hosts:
        return 0.0, _STRONGEST_PRIOR
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    overdispersion = (
        squared_failures - total_docs * mean**2 - (num_hosts - 1) * variance
    )
    if overdispersion <= 0:
        return mean, _STRONGEST_PRIOR
    strength = (
        variance
        * (total_docs - squared_sizes / total_docs - (num_hosts - 1))
        / overdispersion
        - 1
    )
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

"""Salted equi-joins for data whose larger side is skewed towards a few hot keys.

Both joins add a salt, the hash of one narrow column, to the join key. They trigger no Spark job
and force no join strategy: predicate pushdown and column pruning still apply, and Spark broadcasts
a side that is within its threshold. Otherwise both sides are reshuffled, which lets adaptive query
execution split partitions that remain skewed after salting, such as those with many identical rows.

Passing ``partitions`` instead uses a shuffle hash join with that many partitions, building on the
smaller side and streaming the other. Task memory then depends on neither input size nor skew.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from lessonledger.sizing import get_shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: JoinType = "inner",
    copies: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` as a salted join, for a much smaller ``lookup``.

    The lookup is replicated ``copies`` times, and ``salt_by`` spreads each key's facts across them.
    """
    salted = facts.withColumn("_salt", _compute_salt(salt_by, copies))
    replicated = lookup.withColumn("_salt", explode(lit(list(range(copies)))))
    salted_key = [*on, "_salt"]
    return salted.join(
        prepare_shuffle_hash_join(replicated, salted_key, partitions), salted_key, how
    ).drop("_salt")


def spread_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: JoinType = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Compute a salted ``rows.join(per_key, on, how)`` when ``per_key`` is too large to copy fully.

    ``salt_by`` distributes each key's rows across all partitions. A ``per_key`` row is replicated
    only for the salts that occur with its key: once for a rare key, many times for a hot key.
    """
    on, salted_key = list(on), [*on, "_salt"]
    salted = rows.withColumn(
        "_salt", _compute_salt(salt_by, get_shuffle_partitions(rows.sparkSession))
    )
    partitioned = salted.repartition(partitions, *salted_key) if partitions else salted
    replicated = (
        partitioned.select(*salted_key)
        .distinct()
        .join(prepare_shuffle_hash_join(per_key, on, partitions), on)
    )
    return salted.join(
        prepare_shuffle_hash_join(replicated, salted_key, partitions), salted_key, how
    ).drop("_salt")


def prepare_shuffle_hash_join(
    build_side: DataFrame, on: Sequence[str], partitions: int | None
) -> DataFrame:
    """Prepare the build side of a shuffle hash join with at least ``partitions`` partitions.

    Spark partitions the other side to match. Without ``partitions``, Spark chooses the strategy.
    """
    return (
        build_side.repartition(partitions, *on).hint("shuffle_hash")
        if partitions
        else build_side
    )


def _compute_salt(column: str, num_salts: int) -> Column:
    """Compute a deterministic salt, so a retried task partitions its rows the same way."""
    return pmod(xxhash64(column), lit(num_salts)).cast("int")

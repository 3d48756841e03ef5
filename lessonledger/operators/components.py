"""Connected components of a graph of ids.

Follows the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of steps is logarithmic in the longest chain's length,
and no step increases the edge count. Each step joins only the unconverged nodes, which quickly
become few enough for Spark to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from lessonledger.operators.joins import lookup_join
from lessonledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(member, root)`` for each non-root node; ``root`` is its component's minimum id.

    ``edges`` has two bigint columns. Edge direction and duplicates are ignored.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("member"), least(*node_cols).alias("root")
    )
    links = links.filter(col("member") != col("root"))
    step = _small_star
    while True:
        links = materialize(links.distinct(), "links")
        unconverged = materialize(_find_unconverged_nodes(links), "unsettled")
        has_chains, has_forks = unconverged.agg(
            bool_or("in_chain"), bool_or("forks")
        ).first()
        if not (has_chains or has_forks):
            return links
        # Alternate large-star and small-star, skipping a step that would be a no-op.
        step = (
            _large_star
            if has_chains and (step is _small_star or not has_forks)
            else _small_star
        )
        links = step(links, unconverged)


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Find members that are also roots or have multiple links, with their ``least`` neighbour."""
    endpoints = links.select("root", explode(array("member", "root")).alias("id"))
    is_member = col("id") != col("root")
    return (
        endpoints.groupBy("id")
        .agg(
            F.min("root").alias("least"),
            bool_or(~is_member).alias("in_chain"),
            (count_if(is_member) > 1).alias("forks"),
        )
        .filter("least < id AND (in_chain OR forks)")
    )


def _large_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour."""
    chain_nodes = unsettled.filter("in_chain").selectExpr("id AS root", "least")
    joined = lookup_join(links, chain_nodes, ["root"], "member", "left")
    return joined.select("member", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    fork_nodes = unsettled.filter("forks").selectExpr("id AS member", "least")
    member = when(col("root") > col("least"), col("root")).otherwise(col("member"))
    joined = lookup_join(links, fork_nodes, ["member"], "root", "left")
    return joined.select(
        member.alias("member"), coalesce("least", "root").alias("root")
    )

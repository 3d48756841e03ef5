"""Near-duplicate detection using exact Jaccard similarity over word shingles.

Documents are indexed in a forest of signature trees, each small enough for one task. A single tree
over the whole corpus would not prune, because the bitmaps near its root would be saturated.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is assigned to a leader, the most central document it shares a prefix token with.
   Each leader's members are split into trees.
3. Each tree is joined with itself and its leader, then split in two: the leader's *family*, now
   known to be in the leader's connected component, and the remaining documents.
4. The roots are joined in Spark. Root signatures are stored sparsely, as the union of their prefixes
   with a size range per token. Root pairs that allow enough overlap are traversed in tasks, unless
   they share a family. This avoids self-joining a very large cluster of near duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    reverse,
    struct,
    when,
    xxhash64,
)

from lessonledger.llm.arrays import unpack_column, find_run_offsets
from lessonledger.llm.blocks import BLOCK_BYTES
from lessonledger.llm.shingle_sets import build_shingle_sets
from lessonledger.llm.signature_tree import find_similar_pairs
from lessonledger.operators.components import connected_components
from lessonledger.operators.joins import lookup_join
from lessonledger.sizing import get_shuffle_partitions
from lessonledger.sources.scratch import materialize

# Fixed per-document weight, added to its token count. This bounds the number of leaves per tree.
_LEAF_WEIGHT = 512
# Splitting a leader's members further would not reduce skew, and each part replicates the leader.
_PARTS_PER_PARTITION = 8
_TREES_SCHEMA = (
    "tree bigint, family bigint, weight bigint, "
    "leaves array<struct<doc_id: bigint, size: bigint, tokens: binary, link: bigint>>, "
    "signature array<struct<token: bigint, smallest: bigint, largest_partner: bigint>>"
)
_PAIRS_SCHEMA = "doc_id bigint, partner_id bigint, similarity double"

RecordBatchIterator = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tree_tokens: int = 250_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each component by its minimum id.

    Each document is the set of its ``shingle_words``-word shingles, ASCII-lowercased and hashed to
    64 bits; a shorter text is a single shingle. Two documents are connected if their Jaccard
    similarity is at least ``threshold``. ``tree_tokens`` sets tree size without affecting results.

    Null and blank texts have an empty set and match nothing; long texts are processed in full. Rows
    with the same id form one document with the union of their shingles. Null ids are dropped.
    Empty input returns an empty DataFrame.
    """
    sets, duplicates, trees, min_similarity = _build_forest(
        docs, shingle_words, threshold, tree_tokens, block_bytes
    )

    def find_spanning_edges(tree_group: pa.Table) -> pa.Table:
        leaves, is_host = _unpack_tree_pairs(tree_group)
        labels, first_indices = np.unique(leaves["link"], return_index=True)
        new_labels = _propagate_min_labels(
            leaves["link"].to_numpy(),
            _find_similar_leaves(leaves, min_similarity, is_host),
        )[first_indices]
        return pa.table({"doc_id": labels, "link": new_labels}).filter(
            labels != new_labels
        )

    local_edges = trees.select(inline(arrays_zip("leaves.doc_id", "leaves.link")))
    cross_edges = _group_candidate_tree_pairs(trees, tree_tokens).applyInArrow(
        find_spanning_edges, local_edges.schema
    )
    components = connected_components(local_edges.union(cross_edges).union(duplicates))
    return sets.join(
        components.withColumnRenamed("member", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tree_tokens: int = 250_000,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs behind :func:`cluster_near_duplicates`, with the same edge cases.

    The first DataFrame, ``(doc_id, original)``, maps each document to the minimum id with the same
    shingle set. The second, ``(doc_id, partner_id, similarity)``, lists each similar pair of
    originals once, smaller id first. It grows quadratically with cluster size, so for deduplication
    use :func:`cluster_near_duplicates`, which needs at most one edge per document.
    """
    sets, duplicates, trees, min_similarity = _build_forest(
        docs, shingle_words, threshold, tree_tokens, block_bytes
    )

    def find_all_pairs(batches: RecordBatchIterator) -> RecordBatchIterator:
        leaves, is_host = _unpack_tree_pairs(pa.Table.from_batches(batches))
        ids = leaves["doc_id"].to_numpy()
        sizes = leaves["size"].to_numpy()
        for a, b, overlap in _find_similar_leaves(
            leaves, min_similarity, None if is_host.all() else is_host
        ):
            pair_ids = {
                "doc_id": np.minimum(ids[a], ids[b]),
                "partner_id": np.maximum(ids[a], ids[b]),
            }
            yield pa.record_batch(
                pair_ids | {"similarity": overlap / (sizes[a] + sizes[b] - overlap)}
            )

    single_trees = trees.selectExpr("tree AS host", "tree", "leaves").groupBy("host")
    # Null out the family so that tree pairs already known to be connected are not skipped.
    tree_pairs = _group_candidate_tree_pairs(
        trees.withColumn("family", lit(None).cast("bigint")), tree_tokens
    )
    original = coalesce("original", "doc_id").alias("original")
    return (
        sets.join(duplicates, "doc_id", "left").select("doc_id", original),
        single_trees.applyInArrow(find_all_pairs, _PAIRS_SCHEMA).union(
            tree_pairs.applyInArrow(find_all_pairs, _PAIRS_SCHEMA)
        ),
    )


class _SignatureForest(NamedTuple):
    sets: DataFrame
    copies: DataFrame
    trees: DataFrame
    threshold: Fraction


def _build_forest(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    tree_tokens: int,
    block_bytes: int,
) -> _SignatureForest:
    """Deduplicate shingle sets, assign leaders and build trees (steps 1-3 in the module docstring)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sets = materialize(
        build_shingle_sets(docs, shingle_words, min_similarity, block_bytes),
        "shingle-sets",
    )
    candidates = sets.filter(col("digest").isNotNull())
    digest_groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = digest_groups.filter("original < last")
    with_originals = lookup_join(
        candidates, duplicate_groups, ["digest"], "doc_id", "left"
    )
    with_originals = materialize(
        with_originals.drop("tokens", "digest", "last"), "equal-sets"
    )
    is_duplicate = coalesce(col("original") < col("doc_id"), lit(False))

    def build_group_trees(batches: RecordBatchIterator) -> RecordBatchIterator:
        return _build_trees(batches, min_similarity, tree_tokens)

    prefix_candidates = _find_prefix_candidates(
        with_originals.filter(~is_duplicate), min_similarity, tree_tokens
    )
    leaves = prefix_candidates.join(
        candidates.select("doc_id", "size", "tokens"), "doc_id"
    )
    trees = (
        leaves.select("doc_id", "size", "tokens", "postings", inline("places"))
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", "is_member", "doc_id")
        .groupBy("leader", "part")
        .applyInArrow(build_group_trees, _TREES_SCHEMA)
    )
    duplicates = with_originals.filter(is_duplicate).select("doc_id", "original")
    return _SignatureForest(
        sets, duplicates, materialize(trees, "trees"), min_similarity
    )


def _find_prefix_candidates(
    sets: DataFrame, min_similarity: Fraction, tree_tokens: int
) -> DataFrame:
    """Return documents sharing a prefix token, with ``postings`` and part assignments (``places``).

    The overlap of two sets is bounded by the tokens from their first shared token onward. A
    posting's ``largest_partner`` is the largest set size for which that bound meets the threshold.
    Each document is a member of one part of its leader's group, and is replicated to every part of
    the group it leads. Parts can be any size because they are streamed and split into trees.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    max_overlap_sql = (
        f"(size * {numerator} + {denominator - 1}) div {denominator} + from_end"
    )
    largest_partner = expr(
        f"({max_overlap_sql}) * {numerator + denominator} div {numerator} - size AS largest_partner"
    )
    postings = sets.select(
        "*", posexplode(reverse("prefix")).alias("from_end", "token")
    )
    num_trees = ceil(F.sum(col("size") + _LEAF_WEIGHT) / tree_tokens)
    max_parts = _PARTS_PER_PARTITION * get_shuffle_partitions(sets.sparkSession)
    leaders = postings.groupBy("token").agg(
        F.max(struct("centrality", "doc_id")).alias("best"),
        least(num_trees, lit(max_parts)).alias("parts"),
        count("*").alias("holders"),
    )
    membership = struct(
        col("choice.best.doc_id").alias("leader"),
        pmod(xxhash64("doc_id"), col("choice.parts")).alias("part"),
        lit(True).alias("is_member"),
    )
    leader_replicas = expr(
        "transform(sequence(0, led_parts - 1), "
        "part -> named_struct('leader', doc_id, 'part', part, 'is_member', false))"
    )
    assignments = coalesce(array_append(leader_replicas, membership), array(membership))
    return (
        lookup_join(
            postings, leaders.filter("holders > 1"), ["token"], "doc_id", copies=2
        )
        .groupBy("doc_id")
        .agg(
            collect_list(struct("token", largest_partner)).alias("postings"),
            F.max(struct("best", "parts")).alias("choice"),
            F.max(when(expr("best.doc_id = doc_id"), col("parts"))).alias("led_parts"),
        )
        .select("doc_id", "postings", assignments.alias("places"))
    )


def _group_candidate_tree_pairs(trees: DataFrame, tree_tokens: int) -> GroupedData:
    """Find tree pairs whose root signatures allow a new edge, grouped by the heavier tree (``host``).

    Each host's lighter partners are split into batches weighing about ``tree_tokens``.
    """
    roots = trees.select("tree", "family", "weight", inline("signature"))
    # Exclude each token's most frequent family from the left side so it is never self-joined.
    token_window = Window.partitionBy("token")
    roots = roots.withColumns(
        {
            "main": mode("family", True).over(token_window),
            "holders": count("*").over(token_window),
        }
    ).filter("holders > 1")
    pairs = (
        roots.alias("a")
        .join(roots.alias("b"), "token")
        .filter(
            "(a.family = a.main) IS NOT TRUE AND (a.family = b.family) IS NOT TRUE "
            "AND a.tree <> b.tree "
            "AND a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner"
        )
    )
    sort_keys = [struct(f"{side}.weight", f"{side}.tree") for side in "ab"]
    cumulative_weight = F.sum("guest.weight").over(
        Window.partitionBy("host").orderBy("guest")
    )
    return (
        pairs.select(
            greatest(*sort_keys)["tree"].alias("host"), least(*sort_keys).alias("guest")
        )
        .distinct()
        .withColumn("turn", floor(cumulative_weight / tree_tokens))
        .select("host", "turn", explode(array("host", "guest.tree")).alias("tree"))
        .distinct()
        .join(trees.select("tree", "leaves"), "tree")
        .groupBy("host", "turn")
    )


def _build_trees(
    batches: RecordBatchIterator, min_similarity: Fraction, tree_tokens: int
) -> RecordBatchIterator:
    """Split a part's members into trees and label their components. The leader must be the first row."""
    leader = None
    for batch in batches:
        leader = leader or batch[:1]
        members = batch.filter(batch["is_member"])
        weights = members["size"].to_numpy() + _LEAF_WEIGHT
        for start, end in pairwise(find_run_offsets(np.cumsum(weights) // tree_tokens)):
            leaves = pa.Table.from_batches([leader, members[start:end]])
            ids = leaves["doc_id"].to_numpy()
            labels = _propagate_min_labels(
                ids, _find_similar_leaves(leaves, min_similarity)
            )
            connected_to_leader = labels[1:] == labels[0]
            leaves = leaves[1:].append_column(
                "link", [np.where(connected_to_leader, ids[0], labels[1:])]
            )
            for mask, family_id in (
                (connected_to_leader, ids[0]),
                (~connected_to_leader, None),
            ):
                if mask.any():
                    yield _build_tree_row(leaves.filter(mask), family_id)


def _build_tree_row(leaves: pa.Table, family_id: int | None) -> pa.RecordBatch:
    sizes = leaves["size"].to_numpy()
    postings = _list_array_to_table(leaves["postings"])
    order = np.argsort(postings["token"])
    tokens, max_partner_sizes = (
        column.to_numpy()[order] for column in postings.columns
    )
    group_starts = find_run_offsets(tokens)[:-1]
    posting_set_sizes = sizes[pc.list_parent_indices(leaves["postings"])][order]
    signature = {
        "token": tokens[group_starts],
        "smallest": np.minimum.reduceat(posting_set_sizes, group_starts),
        "largest_partner": np.maximum.reduceat(max_partner_sizes, group_starts),
    }
    return pa.record_batch(
        {
            "tree": [pc.min(leaves["doc_id"])],
            "family": pa.array([family_id], pa.int64()),
            "weight": [(sizes + _LEAF_WEIGHT).sum()],
            "leaves": _table_to_list_array(
                leaves.select(["doc_id", "size", "tokens", "link"])
            ),
            "signature": _table_to_list_array(pa.table(signature)),
        }
    )


def _unpack_tree_pairs(tree_group: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a tree group's flattened leaves and a mask of those in the host tree."""
    is_host = tree_group["tree"].to_numpy() == tree_group["host"].to_numpy()
    return (
        _list_array_to_table(tree_group["leaves"]),
        is_host[pc.list_parent_indices(tree_group["leaves"])],
    )


def _find_similar_leaves(
    leaves: pa.Table, min_similarity: Fraction, join_side: np.ndarray | None = None
) -> Iterator:
    tokens, offsets = unpack_column(leaves["tokens"], np.uint64)
    return find_similar_pairs(
        tokens, offsets, leaves["size"].to_numpy(), min_similarity, join_side
    )


def _propagate_min_labels(labels: np.ndarray, pairs: Iterator) -> np.ndarray:
    """Return the minimum label in each leaf's connected component, using union-find.

    Leaves are connected by a pair or a shared label. Pairs are streamed and never stored.
    """
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    for left, right, _ in pairs:
        while not np.array_equal(
            left_roots := roots[label_indices[left]],
            right_roots := roots[label_indices[right]],
        ):
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return unique_labels[roots[label_indices]]


def _list_array_to_table(lists: pa.ChunkedArray) -> pa.Table:
    return pa.Table.from_struct_array(pc.list_flatten(lists))


def _table_to_list_array(rows: pa.Table) -> pa.Array:
    return pa.ListArray.from_arrays(
        [0, len(rows)], rows.to_struct_array().combine_chunks()
    )

"""Corpus-wide posting lists, built so that any two similar sets share at least one list.

A `node` represents one distinct shingle set. Two nodes that share a given fraction of their values
must also share one of their rarer values (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008). Prefix filtering therefore indexes a node only by those values, and
never by its boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.dedup.sketches import SimilarityConfig
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize

# Guards against upward floating-point rounding when multiplying an overlap fraction by a set size.
_ROUNDING_TOLERANCE = 1e-9


def build_sketch_posting_lists(
    sketches: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize posting lists of sketch values for the (`node`, `sketch`) rows found in `nodes`.

    Returns:
        `value`, `node` and `members` (the length of the posting list, at least two).
    """
    postings = _explode_postings(sketches.join(nodes, "node", "left_semi"), "sketch")
    # Any consistent ordering of the values works, so count frequencies without the join.
    prefix_postings = _prefix_filter_postings(
        postings, _explode_postings(sketches, "sketch"), similarity.least_estimate
    )
    return materialize(
        prefix_postings.select("value", "node", "members"), "sketch-lists"
    )


def deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Deduplicate posting lists with identical members and materialize them as (`value`, `node`).

    Near-duplicates share dozens of lists, but only one is needed. Each list is collected into a
    single row, so list lengths must be bounded.
    """
    lists = postings.groupBy("value").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    distinct = lists.groupBy("nodes").agg(F.min("value").alias("value"))
    return materialize(
        distinct.select("value", F.explode("nodes").alias("node")), "distinct-lists"
    )


def build_shingle_posting_lists(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build (`value`, `node`, `centrality`) postings from (`node`, `shingles`) rows.

    Sketches cannot distinguish duplicates from texts that are two-thirds boilerplate. Full sets
    allow positional filtering: a node is dropped from a list unless its remaining shingles could
    reach the similarity threshold with the list's smallest set. A node's `centrality` is the mean
    number of nodes that share its shingles.
    """
    postings = _explode_postings(sets, "shingles")
    percent = similarity.percent
    can_match = (100 + percent) * F.col("rest") >= percent * (
        F.col("size") + F.col("smallest")
    )
    prefix_postings = _prefix_filter_postings(postings, postings, percent / 100)
    return prefix_postings.filter(can_match).select("value", "node", "centrality")


def _explode_postings(nodes: DataFrame, array_col: str) -> DataFrame:
    with_size = nodes.withColumn("size", F.size(array_col).cast("bigint"))
    return with_size.select("node", "size", F.explode(array_col).alias("value"))


def _prefix_filter_postings(
    postings: DataFrame, all_postings: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep each node's values that could be the rarest in a shared fraction of `min_overlap`.

    Frequencies come from `all_postings`. A posting's `rest` is the number of the node's values from
    that value through its most frequent one.
    """
    frequencies = (
        all_postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared = lookup_join(
        postings, materialize(frequencies, "shared-values"), like=all_postings
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "value")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.select(
        "value",
        "node",
        "size",
        F.row_number().over(frequency_window).cast("bigint").alias("rest"),
        (F.sum("holders").over(node_window) / F.col("size")).alias("centrality"),
    )
    in_prefix = F.col("rest") >= (min_overlap - _ROUNDING_TOLERANCE) * F.col("size")
    prefix_postings = materialize(ranked.filter(in_prefix), "postings")
    list_stats = prefix_postings.groupBy("value").agg(
        F.expr("count(*) members"), F.expr("min(size) smallest")
    )
    return lookup_join(prefix_postings, list_stats.filter("members > 1"))

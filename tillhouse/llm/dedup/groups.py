"""Group near-duplicate documents and deduplicate a corpus to one document per group.

1. The first pass computes a sketch of each text and collapses rows with identical shingle sets
   into a single node.
2. Posting lists of sketch values identify candidate nodes that may have an edge. Most have none.
3. A second pass materializes the candidates' texts. Posting lists too large to resolve with
   sketches are rebuilt from the full shingle sets.
4. Each tile of nodes counts sketch overlaps, filters pairs by the union sketch's estimate and
   verifies them by exact Jaccard similarity. The groups are the connected components of the
   resulting graph.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import ROW_KEY, row_key, with_row_key
from tillhouse.llm.dedup.lists import (
    deduplicate_posting_lists,
    build_shingle_posting_lists,
    build_sketch_posting_lists,
)
from tillhouse.llm.dedup.sketches import SimilarityConfig, shingle_set, shingle_summary
from tillhouse.llm.dedup.tiles import find_linked_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)
from tillhouse.runtime.session import fits_broadcast

BLOCK_NODES = 128

# Broadcast up to this many short keys to avoid shuffling wide rows. Larger sets use a regular join.
MAX_BROADCAST_KEYS = 500_000

_SET_KEY_COLUMNS = ["set_high", "set_low"]


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group documents into connected components by text similarity.

    Texts that are null or contain no words have no shingles and never match. Texts are compared in
    full, regardless of length. Every input row produces an output row, and an empty corpus produces
    none. Rows that share an id are grouped by their own texts, null ids sort last, and other
    columns are ignored. `block_nodes` sets the work unit size and does not affect the result.

    Returns:
        A DataFrame with `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and
        `kept` (whether `doc_id` equals `component_id`).
    """

    def build_groups() -> DataFrame:
        return _assign_representatives(documents, similarity, block_nodes).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "doc_id <=> leader.doc_id AS kept",
        )

    return materialize_and_clean_up(
        documents.sparkSession, build_groups, "near-duplicates"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return, with all its columns, exactly one row of each of the `near_duplicate_groups`.

    It has the smallest id. Rows with equal ids are told apart by hashes of their texts, and then by
    their other columns.
    """

    def find_duplicate_keys() -> DataFrame:
        rows = _assign_representatives(documents, similarity, block_nodes)
        same_key_expr = (
            "key_id = leader.key_id AND key_text = leader.key_text AS like_leader"
        )
        return (
            rows.filter("row <> leader.row")
            .selectExpr(*ROW_KEY, same_key_expr)
            .distinct()
        )

    duplicate_keys = materialize_and_clean_up(
        documents.sparkSession, find_duplicate_keys, "duplicates"
    )
    counts = duplicate_keys.selectExpr(
        "count(*) AS keys", "count_if(like_leader) AS repeated"
    ).first()
    join_condition = [
        column == duplicate_keys[name] for name, column in row_key(documents).items()
    ]
    unique_rows = documents.join(
        _broadcast_if_small(duplicate_keys, counts["keys"]), join_condition, "left_anti"
    )
    if not counts["repeated"]:
        return unique_rows
    tied_keys = _broadcast_if_small(
        duplicate_keys.filter("like_leader"), counts["repeated"]
    )
    return unique_rows.union(
        _deduplicate_by_key(documents.join(tied_keys, join_condition, "left_semi"))
    )


def _assign_representatives(
    documents: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Add a unique `row` id and a `leader` struct with the group representative's key, row and id."""
    summaries = with_row_key(documents).select(
        "doc_id", *ROW_KEY, shingle_summary(similarity).alias("summary")
    )
    with_row_ids = summaries.select(
        "*", "summary.*", F.monotonically_increasing_id().alias("row")
    )
    rows = materialize(with_row_ids.drop("summary"), "sketches")

    nodes = rows.filter("size > 0").groupBy(*_SET_KEY_COLUMNS, "size")
    nodes = nodes.agg(
        F.min(_row_identity()).alias("first"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", F.col("first.row")), "nodes")
    components = _find_components(documents, rows, nodes, similarity, block_nodes)

    grouped = nodes.drop("size").join(components, "node", "left")
    grouped = grouped.filter("copies > 1 OR component IS NOT NULL")
    grouped = materialize(
        grouped.withColumn("component", F.nvl("component", "node")), "grouped"
    )
    representatives = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    representative_by_set = lookup_join(grouped, representatives).select(
        *_SET_KEY_COLUMNS, "leader"
    )
    joined = lookup_join(rows.drop("sketch"), representative_by_set, how="left")
    return joined.withColumn("leader", F.coalesce("leader", _row_identity()))


def _find_components(
    documents: DataFrame,
    rows: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return the connected `component` of each candidate `node`."""
    postings = build_sketch_posting_lists(
        rows.selectExpr("row AS node", "sketch"), nodes, similarity
    )

    is_oversized = F.col("members") > block_nodes
    candidates = (
        postings.groupBy("node")
        .agg(F.max(is_oversized).alias("crowded"))
        .join(nodes, "node")
    )
    candidates = candidates.select(
        "node", "size", "crowded", "first.key_id", "first.key_text"
    )
    candidates, counts = materialize_with_metrics(
        candidates,
        "listed-nodes",
        F.expr("count(*) AS nodes"),
        F.expr("count_if(crowded) AS crowded"),
    )
    texts = _materialize_candidate_texts(
        documents, _broadcast_if_small(candidates, counts["nodes"])
    )

    postings = deduplicate_posting_lists(postings.filter(~is_oversized)).withColumn(
        "centrality", F.lit(0.0)
    )
    if counts["crowded"]:
        nodes_to_reindex = candidates.filter("crowded").select("node")
        sets = materialize(
            _with_shingle_sets(nodes_to_reindex, texts.filter("crowded"), similarity),
            "crowded-sets",
        )
        exact_postings = build_shingle_posting_lists(sets, similarity)
        postings = materialize(
            _drop_redundant_lists(postings, candidates).union(exact_postings), "lists"
        )
    add_shingle_sets = partial(_with_shingle_sets, texts=texts, similarity=similarity)
    return find_linked_components(
        postings, candidates, add_shingle_sets, similarity, block_nodes
    )


def _drop_redundant_lists(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop sketch posting lists whose members are all covered by the full shingle posting lists."""
    is_covered = F.bool_and("crowded").over(Window.partitionBy("value"))
    flagged = postings.join(candidates, "node").withColumn("covered", is_covered)
    return flagged.filter("NOT covered").select(postings.columns)


def _materialize_candidate_texts(
    documents: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Materialize the `text` of each candidate `node`, once per occurrence of its row in the corpus."""
    texts = with_row_key(documents).drop("doc_id").join(candidates, ROW_KEY)
    return materialize(texts.select("node", "crowded", "text"), "listed-texts")


def _with_shingle_sets(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `shingles` column to materialized rows by joining the texts on `node`.

    Deduplication and the join share a single shuffle of the texts. The shingle sets are larger
    than the texts, so they are computed after the shuffle.
    """
    node_ids = rows.select("node")
    if fits_broadcast(node_ids):
        texts = texts.join(node_ids, "node", "left_semi")
    joined = lookup_join(rows, texts.select("node", "text").dropDuplicates(["node"]))
    return joined.select(*rows.columns, shingle_set(similarity).alias("shingles"))


def _row_identity() -> Column:
    return F.struct(*ROW_KEY, "row", "doc_id")


def _broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    rank_col = f"place_{uuid4().hex}"
    window = Window.partitionBy(*row_key(rows).values()).orderBy(
        F.to_json(F.struct("*"))
    )
    return (
        rows.withColumn(rank_col, F.row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )

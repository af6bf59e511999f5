"""Match strings within Levenshtein distance 2 without pairwise comparisons.

Two strings are within that distance if and only if both match a pattern `head ? middle ? tail`,
where each wildcard matches zero or one character. Patterns can therefore serve as equi-join or
grouping keys.

A string has a pattern for every pair of positions, but few are needed. The first edit can be placed
just after the two strings' common prefix, and the last just before their common suffix. Only branch
points, where a string diverges from another, are tried, and these are few even for long strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import estimated_bytes, shuffle_partitions

STORED_BYTES_PER_TASK = 64 * 2**10


def two_edit_patterns(texts: DataFrame) -> DataFrame:
    """Return `id` and `key` rows for matching strings by edit distance.

    Two strings share a key if and only if they are in the same block and at most two edits apart.
    An edit inserts, deletes or substitutes one code point.

    `texts` must have columns `id`, `block` and `text` and be unique on (`block`, `text`). It is
    scanned several times.
    """
    prefix_len, suffix_len, first_gap, last_gap = map(
        F.col, ("head", "tail", "first_gap", "last_gap")
    )
    remaining_len = F.length("text") - prefix_len
    middle_len = remaining_len - first_gap - last_gap - suffix_len
    # If the strings differ only by deletions, the suffix can start right after the wildcards.
    suffix_lengths = F.array_union(
        "tails", F.sequence(remaining_len - 2, remaining_len)
    )
    pattern = F.struct(
        "block",
        F.left("text", prefix_len).alias("head"),
        F.substr("text", prefix_len + first_gap + 1, middle_len).alias("middle"),
        F.right("text", suffix_len).alias("tail"),
    )
    return (
        _repartition_texts(
            materialize(texts.join(_find_branch_points(texts), "id"), "partings")
        )
        .withColumn("head", F.explode("heads"))
        .withColumn("tail", F.explode(suffix_lengths))
        .withColumn("first_gap", F.explode(F.lit([0, 1])))
        .withColumn("last_gap", F.explode(F.lit([0, 1])))
        .filter((suffix_len >= 0) & (middle_len >= 0))
        .select("id", pattern.alias("key"))
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return the prefix (`heads`) and suffix (`tails`) lengths at each string's branch points."""
    prefixes = (
        _repartition_texts(texts)
        .selectExpr(
            "*", "stack(2, 'head', text, 'tail', reverse(text)) AS (side, letters)"
        )
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.length("letters"))))
        .select(
            "id",
            "side",
            "length",
            F.xxhash64("block", "side", F.left("letters", "length")).alias("stem"),
            F.xxhash64(F.substr("letters", F.col("length") + 1, F.lit(1))).alias(
                "next"
            ),
        )
    )
    trie_nodes = prefixes.groupBy("stem").agg(
        (F.min("next") < F.max("next")).alias("forks")
    )
    branch_points = materialize(trie_nodes.filter("forks").select("stem"), "forks")
    length_aggs = (
        F.collect_list(F.when(F.col("side") == side, F.col("length"))).alias(f"{side}s")
        for side in ("head", "tail")
    )
    return (
        lookup_join(prefixes, branch_points, how="left_semi")
        .groupBy("id")
        .agg(*length_aggs)
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Split `texts` into small partitions, since each row later explodes into about 100 rows."""
    num_partitions = estimated_bytes(texts) // STORED_BYTES_PER_TASK + 1
    return texts.repartition(
        min(num_partitions, shuffle_partitions(texts.sparkSession)), "id"
    )

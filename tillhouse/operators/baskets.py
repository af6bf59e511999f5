"""Exact item co-occurrence counts for baskets that may contain most of the catalogue.

Only small baskets are exploded into all item pairs. Large baskets are stored as membership rows,
and each query first prunes them to the few items needed to compute its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import repeat_rows, union_all
from tillhouse.operators.lookup import lookup_join, prune_dimension
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.runtime.scratch import materialize, materialize_with_count
from tillhouse.runtime.session import shuffle_partitions

MAX_SMALL_BASKET = 64
TILE_SIZE = 200


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, split by size.

    Attributes:
        small: One row per small basket, with its sorted `items`.
        large: `basket` and `item` rows for large baskets, numbered by ascending size. None if
            there are no large baskets.
        count: The total number of baskets.
    """

    small: DataFrame
    large: DataFrame | None
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_keys: Sequence[str],
        item: str,
        max_small: int = MAX_SMALL_BASKET,
    ) -> Baskets:
        """Group `item` by `basket_keys`. Small baskets have at most `max_small` distinct items."""

        def find_large_baskets(members: DataFrame) -> tuple[DataFrame, int]:
            counts = members.groupBy(*basket_keys).count()
            return materialize_with_count(
                counts.filter(F.col("count") > max_small), "basket-sizes"
            )

        df = df.select(*basket_keys, F.col(item).alias("item"))
        sizes, large_count = find_large_baskets(df)
        if large_count:
            # Duplicates can inflate sizes. Deduplicate and recount only baskets over the limit.
            sizes, large_count = find_large_baskets(
                lookup_join(df, sizes, how="left_semi").distinct()
            )
        large = None
        if large_count:
            basket_ids = with_row_numbers(sizes, ["count"], "basket")
            large = materialize(
                lookup_join(df, basket_ids).select("basket", "item").distinct(), "large"
            )
            df = lookup_join(df, basket_ids, how="left_anti")
        small = df.groupBy(*basket_keys).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        small, small_count = materialize_with_count(small.select("items"), "small")
        return cls(small, large, small_count + large_count)

    def item_counts(self) -> DataFrame:
        """Return each `item` with the `count` of baskets that contain it."""
        items = self.small.select(F.explode("items").alias("item"))
        if self.large is not None:
            items = items.unionByName(self.large.select("item"))
        return items.groupBy("item").count()

    def small_links(self) -> DataFrame:
        """Return item pairs `a` < `b` with their small-basket co-occurrence count as `weight`."""
        return _sum_pair_weights(
            self.small.selectExpr(
                "items", "posexplode(items) AS (index, a)"
            ).selectExpr(
                "a",
                "explode(slice(items, index + 2, size(items))) AS b",
                "1L AS weight",
            )
        )


def frequent_pairs(
    small_pairs: DataFrame, large: DataFrame | None, min_support: int
) -> DataFrame:
    """Return pairs `a` < `b` that co-occur in at least `min_support` baskets, with their `weight`.

    Items in exactly the same large baskets form an equivalence class. Only class representatives
    (`leader`) are paired, and only their frequent pairs are expanded to all class members.
    """
    is_frequent = F.col("weight") >= min_support
    if large is None:
        return small_pairs.filter(is_frequent)
    item_classes = _group_equivalent_items(large)
    mapped_pairs = lookup_join(
        small_pairs, *build_pair_lookups(item_classes, "leader")
    ).selectExpr(
        "a",
        "b",
        "least(leader_a, leader_b) AS low",
        "greatest(leader_a, leader_b) AS high",
    )
    mapped_pairs = materialize(mapped_pairs, "led-links")
    representatives = large.join(
        item_classes.filter("item = leader"), "item", "left_semi"
    )
    required_pairs = mapped_pairs.filter("low < high").selectExpr(
        "low AS a", "high AS b"
    )
    pair_counts = _count_shared_baskets(
        materialize(representatives, "leaders"), required_pairs, min_support
    )
    infrequent_pairs = pair_counts.filter(~is_frequent).toDF("low", "high", "weight")
    extra_weights = lookup_join(mapped_pairs, infrequent_pairs).select(
        "a", "b", "weight"
    )
    expanded_pairs = _expand_representative_pairs(
        pair_counts.filter(is_frequent), item_classes
    )
    return _sum_pair_weights(small_pairs, extra_weights, expanded_pairs).filter(
        is_frequent
    )


def count_neighbours(small_pairs: DataFrame, large: DataFrame | None) -> DataFrame:
    """Count the distinct `neighbours` of each `item` that shares a basket with another.

    Large baskets are encoded as item bitmaps instead of being exploded into pairs. An item's
    large-basket neighbours come from the union of its baskets' bitmaps, which is computed once
    per equivalence class.
    """
    counts = []
    if large is not None:
        item_classes = _group_equivalent_items(large)
        neighbour_bitmaps = materialize(
            _union_basket_bitmaps(large, item_classes), "reach"
        )
        degrees = neighbour_bitmaps.groupBy("leader").agg(
            F.expr("sum(bit_count(bits)) - 1 AS neighbours")
        )
        counts.append(lookup_join(item_classes, degrees).select("item", "neighbours"))
        small_pairs = _exclude_large_basket_pairs(
            small_pairs, item_classes, neighbour_bitmaps
        )
    counts.append(
        small_pairs.selectExpr("explode(array(a, b)) AS item", "1L AS neighbours")
    )
    totals = (
        union_all(counts).groupBy("item").agg(F.sum("neighbours").alias("neighbours"))
    )
    return totals.filter("neighbours > 0")


def build_pair_lookups(items: DataFrame, column: str) -> list[DataFrame]:
    """Build the lookup tables that add `<column>_a` and `<column>_b` to item pairs."""
    return [
        items.select("item", column).toDF(side, f"{column}_{side}")
        for side in ("a", "b")
    ]


def _sum_pair_weights(*pairs: DataFrame) -> DataFrame:
    return union_all(pairs).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _count_shared_baskets(
    large: DataFrame, required_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Count shared baskets for `required_pairs`, all frequent pairs and all self-pairs.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a frequent pair still co-occurs when
    every item skips its `min_support - 1` largest baskets, so infrequent items and the largest
    baskets generate no candidates. Skipped baskets are counted only for candidate pairs.
    """
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("basket"))
    )
    skipped = large.withColumn("place", size_rank).filter(F.col("place") < min_support)
    skipped = materialize(skipped, "skipped")
    prefix_pairs = _pairs_within(large.join(skipped, ["basket", "item"], "left_anti"))
    pairs = _sum_pair_weights(
        required_pairs.withColumn("weight", F.lit(0)),
        prefix_pairs.withColumn("weight", F.lit(1)),
    )
    pairs = materialize(pairs, "candidates")
    self_pairs = large.selectExpr("item AS a", "item AS b", "1L AS weight")
    pair_counts = _sum_pair_weights(
        pairs, _find_skipped_cooccurrences(pairs, skipped, large), self_pairs
    )
    return materialize(pair_counts, "shared-baskets")


def _expand_representative_pairs(
    pairs: DataFrame, item_classes: DataFrame
) -> DataFrame:
    """Expand representative pairs into all pairs of their class members, balanced across tasks."""
    spans = item_classes.groupBy(F.col("leader").alias("item")).agg(
        F.expr("struct(min(place) AS first, count(*) AS size) AS span")
    )
    pair_spans = lookup_join(
        pairs, *build_pair_lookups(materialize(spans, "twin-spans"), "span")
    )
    pair_spans = materialize(
        pair_spans.selectExpr("*", "span_a.size * span_b.size AS cells"), "twin-pairs"
    )
    index_pairs = repeat_rows(pair_spans, "cells", "cell").selectExpr(
        "span_a.first + cell DIV span_b.size AS left_place",
        "span_b.first + cell % span_b.size AS right_place",
        "a = b AS is_mirrored",
        "weight",
    )
    index_pairs = index_pairs.filter("NOT is_mirrored OR left_place < right_place")
    item_lookups = (
        item_classes.select("place", "item").toDF(f"{side}_place", side)
        for side in ("left", "right")
    )
    return lookup_join(index_pairs, *item_lookups).select(
        F.least("left", "right").alias("a"),
        F.greatest("left", "right").alias("b"),
        "weight",
    )


def _find_skipped_cooccurrences(
    pairs: DataFrame, skipped: DataFrame, large: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket that prefix filtering skipped for either item.

    It is enough to probe the skipped baskets of the item whose smallest skipped basket ID is lower.
    """
    skipped_by_item = skipped.groupBy("item").agg(
        F.sort_array(F.collect_list("basket")).alias("skipped")
    )
    probes = lookup_join(
        pairs, *build_pair_lookups(materialize(skipped_by_item, "skipped"), "skipped")
    ).selectExpr(
        "a",
        "b",
        "explode(least(skipped_a, skipped_b)) AS basket",
        "if(skipped_a <= skipped_b, b, a) AS item",
    )
    return lookup_join(probes, large, how="left_semi").selectExpr(
        "a", "b", "1L AS weight"
    )


def _group_equivalent_items(large: DataFrame) -> DataFrame:
    """Map each `item` to its class representative (`leader`) and bitmap position (`word`, `bit`).

    The item index (`place`) is ordered by each item's smallest basket to keep bitmap words dense.
    Items in the same equivalence class have consecutive indices.
    """
    basket_hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    signature = F.array(F.min("basket"), F.count("*"), *basket_hashes).alias(
        "signature"
    )
    item_signatures = with_row_numbers(
        large.groupBy("item").agg(signature), ["signature"], "place", first=0
    )
    representatives = item_signatures.groupBy("signature").agg(
        F.min("item").alias("leader")
    )
    item_classes = lookup_join(item_signatures, representatives).selectExpr(
        "item",
        "leader",
        "place",
        "place DIV 64 AS word",
        "shiftleft(1L, int(place % 64)) AS bit",
    )
    return materialize(item_classes, "twins")


def _union_basket_bitmaps(large: DataFrame, item_classes: DataFrame) -> DataFrame:
    """Union each representative's basket bitmaps, returning `bits` per `leader` and `word`."""
    members = materialize(lookup_join(large, item_classes), "members")
    bitmaps = members.groupBy("basket", "word").agg(F.bit_or("bit").alias("bits"))
    representatives = members.filter("item = leader").select("basket", "leader")
    tile_counts = representatives.groupBy("basket").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    tiled = lookup_join(representatives, tile_counts).withColumn(
        "tile", F.pmod(F.xxhash64("leader"), "tiles")
    )
    replicated = lookup_join(bitmaps, tile_counts).withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    return (
        tiled.repartition(shuffle_partitions(large.sparkSession), "basket", "tile")
        .join(replicated.hint("merge"), ["basket", "tile"])
        .groupBy("leader", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def _exclude_large_basket_pairs(
    small_pairs: DataFrame, item_classes: DataFrame, neighbour_bitmaps: DataFrame
) -> DataFrame:
    item_lookups = item_classes.selectExpr(
        "item AS a", "leader"
    ), item_classes.selectExpr("item AS b", "word", "bit")
    probes = materialize(
        lookup_join(small_pairs, *item_lookups, how="left"), "placed-links"
    )
    return lookup_join(
        probes, prune_dimension(neighbour_bitmaps, probes), how="left"
    ).filter("nvl(bits & bit, 0) = 0")


def _pairs_within(members: DataFrame) -> DataFrame:
    """Generate item pairs `a` < `b` with a self-join keyed by basket and tile pair."""
    members = materialize(members, "members")
    tile_counts = members.groupBy("basket").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    tiled = lookup_join(members, tile_counts).withColumn(
        "tile", F.pmod(F.xxhash64("item"), "tiles")
    )
    left = tiled.selectExpr(
        "basket",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "item AS x",
    )
    right = tiled.selectExpr(
        "basket", "explode(sequence(0L, tile)) AS low", "tile AS high", "item AS y"
    )
    # The join output is far larger than its input, so Spark must not coalesce the small partitions.
    join_keys = ["basket", "low", "high"]
    return (
        left.repartition(shuffle_partitions(members.sparkSession), *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter("low < high OR x < y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )

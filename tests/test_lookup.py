"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_row_counts
from tests.sessions import COALESCE_PARTITIONS_SETTING, with_settings
from tests.tables import make_df
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.lookup import (
    find_hot_keys,
    lookup_join,
    repeated_lookup,
    prune_dimension,
)


@pytest.fixture
def sales(spark):
    keys = [1] * 600 + [None] * 100 + [99] * 100 + list(range(20))
    return make_df(spark, enumerate(keys), sale="int", key="int")


@pytest.fixture
def labels(spark):
    return make_df(
        spark, ((key, f"label {key}") for key in range(15)), key="int", label="string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster_like, sales, labels, how):
    assert collect_row_counts(
        lookup_join(sales, labels, how=how)
    ) == collect_row_counts(sales.join(labels, "key", how))


@pytest.mark.parametrize("hot", ["key = 1", "key IS NULL"])
def test_hot_key_is_distributed_across_partitions(cluster_like, sales, labels, hot):
    joined_df = lookup_join(sales, labels, how="left").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = collect_row_counts(joined_df.filter(hot).select("task"))
    assert max(rows_per_task.values()) < 0.6 * rows_per_task.total()


def test_many_hot_keys_are_all_salted(spark, cluster_like):
    df = spark.range(1_500 * 8, numPartitions=1).selectExpr("id % 1500 AS key")
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "200",
        COALESCE_PARTITIONS_SETTING: "true",
    }
    with with_settings(spark, many_partitions_conf):
        assert collect_row_counts(find_hot_keys(df, ["key"]).select("_salts")) == {
            (2,): 1_500
        }


def test_low_frequency_keys_are_not_salted(spark, cluster_like):
    assert (
        find_hot_keys(spark.range(1_500 * 8).selectExpr("id % 1500 AS key"), ["key"])
        is None
    )


def test_repeated_lookups_shuffle_only_the_dimension(
    cluster_like, sales, labels, capsys
):
    with repeated_lookup(sales, ["key"], like=labels) as join:
        assert collect_row_counts(join(labels)) == collect_row_counts(
            sales.join(labels, "key")
        )
        join(labels).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("InMemoryTableScan")[0]


@pytest.mark.parametrize(
    ("threshold", "rows"), [("20k", 21), ("-1", 50_000), ("10m", 50_000)]
)
def test_large_dimension_is_pruned_to_referenced_keys(spark, sales, threshold, rows):
    dimension_df = spark.range(50_000).selectExpr("int(id) AS key", "-id AS label")
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        pruned_df = prune_dimension(dimension_df, sales)
    assert pruned_df.count() == rows
    assert collect_row_counts(
        lookup_join(sales, pruned_df, how="left")
    ) == collect_row_counts(sales.join(dimension_df, "key", "left"))


def test_uniformly_distributed_keys_are_not_salted(cluster_like, labels):
    assert find_hot_keys(labels, ["key"]) is None


def test_lookup_join_raises_without_common_join_key(sales, labels):
    with pytest.raises(ValueError, match="no column"):
        lookup_join(sales, labels.drop("key"))


def test_null_safe_join_matches_nulls_only_in_nullable_keys(spark):
    df = make_df(
        spark, [("a", None), ("b", "1"), (None, "1")], name="string", code="string"
    )
    joined_df = null_safe_join(df, df, ["name", "code"], nullable=["code"])
    assert collect_row_counts(joined_df) == {("a", None): 1, ("b", "1"): 1}

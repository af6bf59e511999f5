"""Tests for state kept between micro-batches: compacted history and the product leaderboard."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import collect_row_counts
from tests.tables import make_df
from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake
from tillhouse.streaming import history, leaders
from tillhouse.streaming.history import BatchHistory

NUMBERS = Table("numbers", {"id": "bigint"}, order_key=("id",))


@pytest.fixture
def merged_in_pairs(spark, target, tmp_path, monkeypatch) -> BatchHistory:
    monkeypatch.setattr(history, "PARTS_PER_RUN", 2)
    return BatchHistory(target, Lake(spark, str(tmp_path / "runs")))


def test_history_reads_each_row_once_from_compacted_directories(
    spark, target, merged_in_pairs
):
    for batch_id in range(12):
        target.write_batch(NUMBERS, spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    original_files = set(target.read(NUMBERS).inputFiles())

    for batch_id in range(12):
        history_df = merged_in_pairs.before(NUMBERS, batch_id)
        assert collect_row_counts(history_df) == Counter(zip(range(batch_id)))
        assert (
            len({Path(file).parent for file in history_df.inputFiles()})
            == batch_id.bit_count()
        )
        reread_df = merged_in_pairs.before(NUMBERS, batch_id)
        assert set(reread_df.inputFiles()) == set(history_df.inputFiles())
    assert set(target.read(NUMBERS).inputFiles()) == original_files


def test_interrupted_compaction_is_retried(spark, target, merged_in_pairs, monkeypatch):
    for batch_id in range(2):
        target.write_batch(NUMBERS, spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    original_replace = Lake.replace

    def fail_after_partial_write(lake, table, df):
        original_replace(lake, table, df.limit(1))
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped midway"
    ):
        patch.setattr(Lake, "replace", fail_after_partial_write)
        merged_in_pairs.before(NUMBERS, 2)
    assert collect_row_counts(merged_in_pairs.before(NUMBERS, 2)) == {(0,): 1, (1,): 1}


def test_full_scan_runs_only_when_returns_displace_top_products(
    spark, target, monkeypatch
):
    full_scan_batch_ids = []
    original_before = BatchHistory.before

    def spy_before(self, table, batch_id):
        full_scan_batch_ids.append(batch_id)
        return original_before(self, table, batch_id)

    monkeypatch.setattr(BatchHistory, "before", spy_before)
    monkeypatch.setattr(leaders, "MAX_LEADERS", 14)
    rng = random.Random(0)
    units = Counter()
    sale_counts = Counter()

    def rank_products() -> list[int]:
        return sorted(units, key=lambda product: (-units[product], product))

    def apply_and_check_batch(batch_id: int, unit_deltas: dict[int, int]) -> None:
        units.update(unit_deltas)
        sale_counts.update(unit_deltas.keys())
        totals = [
            (product, Decimal(1), sale_counts[product], units[product])
            for product in unit_deltas
        ]
        changed_df = make_df(spark, totals, **leaders.CHANGED_TOTALS.columns)
        products_df = spark.range(60).toDF("product_id")
        top_products_df = leaders.update_best_sellers(
            target, changed_df, products_df, batch_id
        )
        expected = Counter(
            (product, units[product]) for product in rank_products()[:10]
        )
        assert (
            collect_row_counts(top_products_df.select("product_id", "total_units_sold"))
            == expected
        )

    apply_and_check_batch(0, {product: rng.randint(1, 9) for product in range(50)})
    apply_and_check_batch(1, {product: rng.randint(1, 9) for product in range(40, 60)})
    apply_and_check_batch(2, dict.fromkeys(rank_products()[:3], -20))
    apply_and_check_batch(3, {})
    assert full_scan_batch_ids == []
    apply_and_check_batch(4, dict.fromkeys(rank_products()[:3], -20))
    apply_and_check_batch(5, {rank_products()[-1]: 50, rank_products()[0]: -20})
    assert full_scan_batch_ids == [4]

"""Tests that numeric overflow in fan-out metrics is logged rather than silently ignored."""

from __future__ import annotations

from tests.tables import make_staging_row, write_tables
from tillhouse.quality.rows import dq_pet_fanout
from tillhouse.schema.staging import STAGING


def test_inflated_revenue_overflow_is_logged(spark, tmp_path, caplog):
    rows = [make_staging_row(sale_total_price="9999999999")] * 1_001
    (pet,) = dq_pet_fanout(spark, write_tables(tmp_path, {STAGING: rows})).collect()
    assert (pet.inflated_sales, pet.inflated_revenue) == (1_001**2, None)
    assert "figures of 1 pets are too large" in caplog.text

"""Sortable integer month keys in YYYYMM format, such as 202307, used to partition tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_month() -> Column:
    """Return the YYYYMM month key for `sale_date`."""
    return (F.year("sale_date") * 100 + F.month("sale_date")).alias("sale_month")


def month_start(month_key: int) -> date:
    """Return the first day of the month for a YYYYMM key."""
    return date(month_key // 100, month_key % 100, 1)

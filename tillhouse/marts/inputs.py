"""Warehouse tables and shared aggregates used as mart inputs."""

from __future__ import annotations

from collections.abc import Collection
from enum import Enum
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import aggregate_sales
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import CUSTOMER, PRODUCT, SALES_FACT, STORE, SUPPLIER
from tillhouse.sources.storage import Source

FULL_NAME = "concat_ws(' ', first_name, last_name)"


def _alias_with_prefix(table: Table, *columns: str) -> list[str]:
    return [f"{column} AS {table.name}_{column}" for column in columns]


# Per-table expressions that select and alias the columns used in reports.
REPORT_COLUMNS = {
    SALES_FACT: ["id AS sale_id", "* EXCEPT (id, seller_id)"],
    CUSTOMER: [
        *_alias_with_prefix(CUSTOMER, "id", "country"),
        f"{FULL_NAME} AS customer_name",
    ],
    STORE: _alias_with_prefix(STORE, "id", "name", "city", "country"),
    PRODUCT: [
        *_alias_with_prefix(
            PRODUCT, "id", "name", "category", "price", "rating", "reviews"
        ),
        "supplier_id",
    ],
    SUPPLIER: _alias_with_prefix(SUPPLIER, "id", "name", "country"),
}


class Grain(Enum):
    """Grouping keys for pre-aggregating the fact table before any dimension join.

    Map-side aggregation reduces a best-seller's sales to one row, so no mart shuffles the raw
    fact table and no join has a hot key.
    """

    PRODUCT = ("product_id",)
    CUSTOMER = ("customer_id",)
    STORE = ("store_id",)
    MONTH = ("year(sale_date) AS year", "month(sale_date) AS month")

    def total(self, sales: DataFrame) -> DataFrame:
        """Aggregate revenue, sales and units at this grain."""
        return aggregate_sales(sales, *map(F.expr, self.value))


class MartInputs:
    """Five lazily extracted warehouse tables, with columns aliased for reporting."""

    def __init__(self, source: Source) -> None:
        self._source = source
        self._stored_totals: dict[Grain, DataFrame] = {}

    @cached_property
    def sales(self) -> DataFrame:
        return self._extract(SALES_FACT)

    @cached_property
    def customers(self) -> DataFrame:
        return self._extract(CUSTOMER)

    @cached_property
    def stores(self) -> DataFrame:
        return self._extract(STORE)

    @cached_property
    def products(self) -> DataFrame:
        return self._extract(PRODUCT)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._extract(SUPPLIER)

    def totals(self, grain: Grain) -> DataFrame:
        """Return revenue, sales and units aggregated at `grain`."""
        if grain in self._stored_totals:
            return self._stored_totals[grain]
        return grain.total(self.sales)

    def store_totals(self, grains: Collection[Grain]) -> None:
        """Materialize totals for `grains` so marts that share them do not rescan the fact table."""
        write_tasks = [
            partial(materialize, self.totals(grain), "totals") for grain in grains
        ]
        self._stored_totals.update(
            zip(grains, run_concurrently(self._source.spark, write_tasks))
        )

    def _extract(self, table: Table) -> DataFrame:
        return self._source.extract(table, REPORT_COLUMNS[table])

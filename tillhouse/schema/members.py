"""Mappings from a staging row to its six dimension members.

Source ids in the extract are unreliable, so a dimension member is identified by its natural key:
the typed values of its own columns followed by those of its parent, if it has one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillhouse.schema import warehouse
from tillhouse.schema.staging import TYPED_STAGING
from tillhouse.schema.table import Table


@dataclass(frozen=True, eq=False)
class DimensionSpec:
    """The mapping between a dimension table and its staging columns.

    Attributes:
        name: The dimension's name in reports.
        table: The target dimension table.
        staging_prefix: The prefix of the dimension's column names in staging.
        irregular: Dimension-to-staging column overrides for names that do not follow the prefix.
        parent: The dimension that this one references in the snowflake schema.
    """

    name: str
    table: Table = field(repr=False)
    staging_prefix: str = field(repr=False)
    irregular: Mapping[str, str] = field(default_factory=dict, repr=False)
    parent: DimensionSpec | None = field(default=None, repr=False)

    @property
    def id_column(self) -> str:
        """The name of the foreign key column in tables that reference this dimension."""
        return f"{self.table.name}_id"

    @property
    def attributes(self) -> dict[str, str]:
        """A mapping from each non-key dimension column to its staging column."""
        return {
            column: self.irregular.get(column, self.staging_prefix + column)
            for column in self.table.columns
            if column != self.table.primary_key
            and column not in self.table.foreign_keys
        }

    @property
    def natural_key(self) -> list[str]:
        """The staging columns that identify a member, in the sort order for surrogate keys."""
        return [
            *self.attributes.values(),
            *(self.parent.natural_key if self.parent else []),
        ]

    @property
    def required(self) -> list[str]:
        """The natural key columns that must be non-null for a member to be complete."""
        return [
            column
            for column in self.natural_key
            if column not in TYPED_STAGING.optional
        ]


PETS = DimensionSpec(
    "pet", warehouse.CUSTOMER_PET, "customer_pet_", {"category": "pet_category"}
)
CUSTOMERS = DimensionSpec("customer", warehouse.CUSTOMER, "customer_", parent=PETS)
SELLERS = DimensionSpec("seller", warehouse.SELLER, "seller_")
STORES = DimensionSpec("store", warehouse.STORE, "store_")
SUPPLIERS = DimensionSpec("supplier", warehouse.SUPPLIER, "supplier_")
PRODUCTS = DimensionSpec(
    "product",
    warehouse.PRODUCT,
    "product_",
    {"available_quantity": "product_quantity"},
    parent=SUPPLIERS,
)

ALL_DIMENSIONS = (PETS, CUSTOMERS, SELLERS, SUPPLIERS, PRODUCTS, STORES)

# The dimensions that the sales fact table references directly.
SALE_DIMENSIONS = (CUSTOMERS, SELLERS, STORES, PRODUCTS)

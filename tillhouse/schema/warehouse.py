"""The snowflake schema and the fact table's change feed of new and corrected sales."""

from __future__ import annotations

from tillhouse.schema.table import Table


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


def _keyed_table(name: str, attributes: dict[str, str], **constraints) -> Table:
    columns = {"id": "bigint", **attributes}
    return Table(name, columns, primary_key="id", folder_prefix="wh_", **constraints)


SUPPLIER = _keyed_table(
    "supplier",
    _string_columns("name", "contact", "email", "phone", "address", "city", "country"),
)

CUSTOMER_PET = _keyed_table(
    "customer_pet", _string_columns("type", "name", "breed", "category")
)

SELLER = _keyed_table(
    "seller",
    _string_columns("first_name", "last_name", "email", "country", "postal_code"),
    optional=("postal_code",),
)

STORE = _keyed_table(
    "store",
    _string_columns("name", "location", "city", "state", "country", "phone", "email"),
    optional=("state",),
)

CUSTOMER = _keyed_table(
    "customer",
    {
        **_string_columns("first_name", "last_name"),
        "age": "int",
        **_string_columns("email", "country", "postal_code"),
        "customer_pet_id": "bigint",
    },
    optional=("postal_code", "customer_pet_id"),
    foreign_keys={"customer_pet_id": CUSTOMER_PET},
)

PRODUCT = _keyed_table(
    "product",
    {
        **_string_columns("name", "category"),
        "price": "decimal(10,2)",
        "available_quantity": "int",
        "weight": "decimal(10,1)",
        **_string_columns("color", "size", "brand", "material", "description"),
        "rating": "decimal(2,1)",
        "reviews": "int",
        "release_date": "date",
        "expiry_date": "date",
        "supplier_id": "bigint",
    },
    foreign_keys={"supplier_id": SUPPLIER},
)

SALES_FACT = _keyed_table(
    "sales_fact",
    {
        "customer_id": "bigint",
        "seller_id": "bigint",
        "store_id": "bigint",
        "product_id": "bigint",
        "sale_date": "date",
        "sale_quantity": "int",
        "total_price": "decimal(12,2)",
    },
    foreign_keys={
        "customer_id": CUSTOMER,
        "seller_id": SELLER,
        "store_id": STORE,
        "product_id": PRODUCT,
    },
    synonyms={"date": "sale_date"},
)

SNOWFLAKE = (SUPPLIER, CUSTOMER_PET, SELLER, STORE, CUSTOMER, PRODUCT, SALES_FACT)

FACT_FEED = Table(
    "fact_feed",
    {"message_id": "bigint", "sent_at": "timestamp_ntz", **SALES_FACT.columns},
    optional=tuple(SALES_FACT.columns),
    foreign_keys=SALES_FACT.foreign_keys,
)

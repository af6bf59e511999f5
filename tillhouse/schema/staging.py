"""Schemas for the sales extract: raw lines, string-only staging and typed staging."""

from __future__ import annotations

from tillhouse.schema.table import Table

# The columns of a CSV extract, in file order.
STAGING_COLUMNS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category
    product_weight product_color product_size product_brand product_material product_description
    product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    """.split())

# Source system ids. They restart and collide across files, so they are never used in keys.
SOURCE_ID_COLUMNS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")

# Target types of the numeric and date columns.
PARSED_COLUMNS = {
    "customer_age": "int",
    "product_price": "decimal(10,2)",
    "product_quantity": "int",
    "sale_date": "date",
    "sale_quantity": "int",
    "sale_total_price": "decimal(12,2)",
    "product_weight": "decimal(10,1)",
    "product_rating": "decimal(2,1)",
    "product_reviews": "int",
    "product_release_date": "date",
    "product_expiry_date": "date",
}

EXTRACT_LINES = Table(
    "extract_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)

# The lines of malformed records. Lines of one record share `first_line` and the validation result.
MALFORMED_LINES = Table(
    "malformed_lines",
    {
        **EXTRACT_LINES.columns,
        "first_line": "bigint",
        "problem": "string",
        "field_count": "int",
    },
    optional=("field_count",),
    order_key=("file_name", "line_no"),
)

STAGING = Table(
    "input_csv", dict.fromkeys(STAGING_COLUMNS, "string"), optional=STAGING_COLUMNS
)

REJECTED = Table("rejected", STAGING.columns, optional=STAGING_COLUMNS)

TYPED_STAGING = Table(
    "typed_staging",
    {
        column: PARSED_COLUMNS.get(column, "string")
        for column in STAGING_COLUMNS
        if column not in SOURCE_ID_COLUMNS
    },
    optional=("customer_postal_code", "seller_postal_code", "store_state"),
)

UNPIVOT (
    SELECT
        count(DISTINCT supplier_id) FILTER (has_supplier) AS supplier,
        count(DISTINCT customer_pet_id) FILTER (has_pet) AS customer_pet,
        count(DISTINCT seller_id) FILTER (has_seller) AS seller,
        count(DISTINCT store_id) FILTER (has_store) AS store,
        count(DISTINCT customer_id) FILTER (has_customer) AS customer,
        count(DISTINCT product_id) FILTER (has_product) AS product,
        count(*) FILTER (is_complete) AS sales_fact,
        count(*) FILTER (NOT is_complete) AS rejected
    FROM ${plans/keyed_rows}
) ON * INTO NAME table_name VALUE row_count

SELECT customer_pet_type AS type, customer_pet_name AS name, customer_pet_breed AS breed,
    pet_category AS category, count(*) AS pet_rows, count(*) FILTER (is_complete) AS true_sales,
    coalesce(sum(sale_total_price) FILTER (is_complete), 0)::DECIMAL(18, 2) AS true_revenue,
    true_sales * pet_rows AS inflated_sales,
    (true_revenue * pet_rows)::DECIMAL(18, 2) AS inflated_revenue
FROM ${plans/typed_cells}
WHERE has_pet
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1

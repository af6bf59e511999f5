WITH items AS (
    SELECT DISTINCT (customer_id, store_id, sale_date) AS basket, product_id
    FROM wh_sales_fact
    WHERE sale_quantity > 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3

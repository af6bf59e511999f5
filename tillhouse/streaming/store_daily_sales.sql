SELECT store_id, sale_date,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM ${plans/winning_messages}
GROUP BY ALL

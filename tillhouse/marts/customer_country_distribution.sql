SELECT DATE '2024-01-01' AS as_of_date, country AS customer_country, count(*) AS customers_count
FROM wh_customer
GROUP BY ALL

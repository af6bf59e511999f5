WITH sales AS (
    SELECT *,
        date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM wh_sales_fact
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
    cohort_customers, count(DISTINCT customer_id) AS active_customers,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue,
    active_customers / cohort_customers AS retention
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3

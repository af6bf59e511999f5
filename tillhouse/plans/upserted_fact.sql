WITH winners AS ${plans/winning_messages}
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM wh_sales_fact ANTI JOIN winners USING (id)

SELECT id, customer_id, seller_id, store_id, product_id, sale_date, sale_quantity, total_price,
    message_id
FROM ${plans/judged_messages}
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1

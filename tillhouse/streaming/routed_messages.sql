SELECT message_id, id, sale_date, total_price, status FROM ${plans/judged_messages}

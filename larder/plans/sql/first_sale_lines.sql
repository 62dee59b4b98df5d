SELECT s.* FROM paired_sale_lines s SEMI JOIN staged_orders o USING (order_key)
WHERE event_id > -1
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id, item_no, payment_no) = 1

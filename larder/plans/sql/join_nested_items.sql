SELECT * EXCLUDE (restaurant_id, order_ts) FROM paired_sale_lines
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id, item_no, payment_no) = 1

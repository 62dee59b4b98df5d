SELECT order_key, item_no, update_ts, restaurant_id, order_ts, product_id, product_name, price, quantity,
       (quantity * price)::DECIMAL(34, 10) AS line_total
FROM staged_order_lines
WHERE update_ts >= TIMESTAMP '2024-03-15 19:00:00'

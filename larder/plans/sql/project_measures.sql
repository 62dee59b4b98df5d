SELECT order_key, item_no, product_id, price, quantity, (quantity * price)::DECIMAL(34, 10) AS line_total
FROM current_order_lines

SELECT order_key, update_ts, item_no, restaurant_id, product_id, product_name,
       try_cast(round(price, 2) AS DECIMAL(14, 2)) AS product_price
FROM staged_order_lines
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_price >= 0

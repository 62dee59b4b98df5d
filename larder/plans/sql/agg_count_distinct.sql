SELECT restaurant_id, product_id, count(DISTINCT order_key) AS order_count, count(*) AS line_count,
       sum(l.quantity)::DECIMAL(24, 5) AS quantity
FROM current_order_lines l
WHERE restaurant_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL

SELECT s.order_key, s.product_id, p.version_no AS product_version,
       s.count, s.price, s.total_sum, s.bonus_payment, s.bonus_grant
FROM first_sale_lines s
JOIN dim_orders o ON o.order_key = s.order_key
JOIN dim_products p
    ON p.restaurant_id = s.restaurant_id AND p.product_id = s.product_id
    AND p.active_from <= s.order_ts AND s.order_ts < p.active_to

SELECT f.* EXCLUDE (loaded_in) FROM fact_product_sales_append f ANTI JOIN restated_keys k USING (order_key)
UNION ALL
SELECT s.order_key, s.product_id, p.version_no, s.count, s.price, s.total_sum, s.bonus_payment, s.bonus_grant
FROM first_sale_lines s
JOIN restated_keys k ON k.order_key = s.order_key
JOIN restated_dim_orders o ON o.order_key = s.order_key
JOIN dim_products_merge p
    ON p.restaurant_id = s.restaurant_id AND p.product_id = s.product_id
    AND p.active_from <= s.order_ts AND s.order_ts < p.active_to

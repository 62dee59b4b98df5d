SELECT *, 1 AS loaded_in FROM early_fact_product_sales
UNION ALL
SELECT s.order_key, s.product_id, p.version_no,
       s.count, s.price, s.total_sum, s.bonus_payment, s.bonus_grant, 2
FROM first_sale_lines s
ANTI JOIN early_fact_product_sales e USING (order_key, product_id)
JOIN dim_orders_merge o ON o.order_key = s.order_key AND o.order_ts = s.order_ts
JOIN dim_products_merge p
    ON p.restaurant_id = s.restaurant_id AND p.product_id = s.product_id
    AND p.active_from <= s.order_ts AND s.order_ts < p.active_to

SELECT s.order_key, s.product_id, date_trunc('month', o.order_ts)::DATE AS order_month, o.order_ts,
       o.order_status, o.user_id, u.user_name, o.restaurant_id, r.restaurant_name, p.product_name,
       s.count, s.price, s.total_sum, s.bonus_payment, s.bonus_grant
FROM fact_product_sales s
JOIN dim_orders o ON o.order_key = s.order_key
JOIN dim_users u ON u.user_id = o.user_id
JOIN dim_restaurants r ON r.restaurant_id = o.restaurant_id AND r.version_no = o.restaurant_version
JOIN dim_products p
    ON p.restaurant_id = o.restaurant_id AND p.product_id = s.product_id AND p.version_no = s.product_version

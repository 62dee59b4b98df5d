SELECT s.*, o.* EXCLUDE (order_key), date_trunc('month', o.order_ts)::DATE AS order_month
FROM fact_product_sales s
JOIN dim_orders o ON o.order_key = s.order_key
WHERE o.order_status = 'CLOSED'

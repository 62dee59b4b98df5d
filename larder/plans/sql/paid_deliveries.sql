SELECT f.*, d.courier_id, d.courier_version, date_trunc('month', o.order_ts)::DATE AS order_month, s.order_total
FROM fact_order_deliveries f
JOIN dim_deliveries d USING (delivery_key)
JOIN dim_orders o USING (order_key)
JOIN (SELECT order_key, sum(total_sum) AS order_total FROM fact_product_sales GROUP BY ALL) s USING (order_key)

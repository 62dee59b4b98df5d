SELECT table_name, date_trunc('month', o.order_ts)::DATE AS order_month, count(*) AS row_count,
       count(DISTINCT order_key) AS order_count, sum(f.amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'fct_product_sales' AS table_name, order_key, total_sum AS amount FROM fact_product_sales
    UNION ALL
    SELECT 'fct_order_deliveries', order_key, tip_sum FROM fact_order_deliveries
) f
JOIN dim_orders o USING (order_key)
GROUP BY ALL

SELECT DISTINCT order_key
FROM (SELECT order_key, order_ts FROM dim_orders_merge UNION ALL SELECT order_key, order_ts FROM staged_orders)
WHERE order_ts >= TIMESTAMP '2024-02-01' AND order_ts < TIMESTAMP '2024-04-01'

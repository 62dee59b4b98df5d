SELECT delivery_id AS delivery_key, order_id AS order_key, tip_sum, rate
FROM staged_deliveries
WHERE tip_sum >= 0 AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, order_id ORDER BY order_ts) = 1

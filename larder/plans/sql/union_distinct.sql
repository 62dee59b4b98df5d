SELECT order_ts AS ts FROM current_orders
WHERE final_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL
UNION
SELECT delivery_ts FROM delivery_payloads WHERE delivery_ts IS NOT NULL

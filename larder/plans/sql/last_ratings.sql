SELECT * FROM last_delivery_payloads
WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL AND rate IS NOT NULL

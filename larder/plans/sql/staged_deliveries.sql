SELECT * FROM standing_delivery_payloads
WHERE length(delivery_id) <= 100 AND order_ts >= TIMESTAMP '2022-01-01'

-- The last record of each delivery and order time.
SELECT * FROM delivery_payloads
WHERE delivery_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, order_ts ORDER BY feed_seq DESC) = 1

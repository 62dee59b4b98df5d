SELECT id AS event_id, doc ->> 'order_id' AS order_key, doc ->> 'order_date' AS order_date,
       json_extract(doc, '$.product_payments[*]') AS payments
FROM outbox_payloads
WHERE event_type = 'bonus_transaction' AND order_key IS NOT NULL

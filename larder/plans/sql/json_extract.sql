SELECT id, doc IS NULL AS is_broken, doc ->> 'user_id' AS account_id, doc ->> 'order_id' AS order_id,
       doc ->> '$.product_payments[0].product_id' AS first_product_id
FROM outbox_payloads

SELECT event_id, order_key, order_date, payment_no, line ->> 'product_id' AS product_id,
       try_cast(line ->> 'bonus_payment' AS DECIMAL(19, 5)) AS bonus_payment,
       try_cast(line ->> 'bonus_grant' AS DECIMAL(19, 5)) AS bonus_grant
FROM (
    SELECT *, unnest(payments) AS line, generate_subscripts(payments, 1)::INTEGER AS payment_no
    FROM outbox_transactions
)

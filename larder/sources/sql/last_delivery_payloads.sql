SELECT *, (epoch_us(delivery_ts) - epoch_us(order_ts)) / 60e6 AS minutes,
       date_trunc('month', order_ts)::DATE AS order_month
FROM delivery_payloads
WHERE delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY feed_seq DESC) = 1

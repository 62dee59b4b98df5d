SELECT feed_seq, delivery_id, order_id, courier_id, order_ts, delivery_ts, rate, tip_sum
FROM delivery_payloads
WHERE NOT is_broken

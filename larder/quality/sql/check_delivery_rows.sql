SELECT * FROM (
    SELECT feed_seq, unnest(if(is_broken, ['broken_json'], [
        CASE WHEN delivery_id IS NULL THEN 'delivery_id_null' END,
        CASE WHEN order_id IS NULL THEN 'order_id_null' END,
        CASE WHEN courier_id IS NULL THEN 'courier_id_null' END,
        CASE WHEN length(delivery_id) > 100 THEN 'delivery_id_length' END,
        CASE WHEN order_ts IS NULL THEN 'order_ts_unreadable' END,
        CASE WHEN delivery_ts IS NULL THEN 'delivery_ts_unreadable' END,
        CASE WHEN year(delivery_ts) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END,
        CASE WHEN exact_rate IS NULL THEN 'rate_null' END,
        CASE WHEN exact_tip IS NULL THEN 'tip_null' END,
        CASE WHEN abs(exact_rate) >= 99.995 THEN 'rate_overflow' END,
        CASE WHEN exact_tip <= -0.005 THEN 'tip_negative' END])) AS rule, delivery_id
    FROM delivery_payloads
)
WHERE rule IS NOT NULL

SELECT load_name, violations, violations = 0 AS committed, if(violations = 0, valid, 0) AS rows_stored
FROM (
    SELECT 'stg_bonus_ranks' AS load_name, count(*) AS violations,
           (SELECT count(*) FROM stg_bonus_ranks) AS valid
    FROM bonus_ranks WHERE id > -1 AND least(bonus_percent, min_payment_threshold) < 0
    UNION ALL
    SELECT 'stg_orders', count(*), (SELECT count(*) FROM staged_orders)
    FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01' AND length(_id) > 100
    UNION ALL
    SELECT 'stg_couriers', count(*), (SELECT count(*) FROM stg_couriers)
    FROM courier_payloads WHERE courier_id IS NULL OR length(courier_id) > 100
    UNION ALL
    SELECT 'stg_deliveries', count(*), (SELECT count(*) FROM stg_deliveries)
    FROM delivery_payloads WHERE delivery_id IS NULL OR length(delivery_id) > 100 OR order_ts IS NULL
)

SELECT o.order_key, u.user_id IS NULL AS user_missing, t.ts IS NULL AS time_missing,
       r.version_no IS NULL AS restaurant_missing, if(m.order_key IS NULL, 'waiting', 'loaded') AS outcome
FROM early_staged_orders o
LEFT JOIN early_dim_users u ON u.user_id = o.user_id
LEFT JOIN early_dim_timestamps t ON t.ts = o.order_ts
LEFT JOIN early_dim_restaurants r
    ON r.restaurant_id = o.restaurant_id AND r.active_from <= o.order_ts AND o.order_ts < r.active_to
LEFT JOIN dim_orders_merge m ON m.order_key = o.order_key
WHERE o.final_status IS NOT NULL AND (user_missing OR time_missing OR restaurant_missing)

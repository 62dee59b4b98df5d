SELECT o.order_key, o.user_id, o.restaurant_id, r.version_no AS restaurant_version, o.order_ts,
       o.final_status AS order_status
FROM staged_orders o
JOIN dim_users u ON u.user_id = o.user_id
JOIN dim_timestamps t ON t.ts = o.order_ts
JOIN dim_restaurants r
    ON r.restaurant_id = o.restaurant_id AND r.active_from <= o.order_ts AND o.order_ts < r.active_to
WHERE o.final_status IS NOT NULL

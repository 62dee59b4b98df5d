SELECT o.order_key, o.restaurant_id, o.order_ts,
       placed.version_no AS version_at_order, placed.restaurant_name AS name_at_order,
       reported.version_no AS version_as_of, reported.restaurant_name AS name_as_of
FROM staged_orders o
LEFT JOIN dim_restaurants placed
    ON placed.restaurant_id = o.restaurant_id
    AND placed.active_from <= o.order_ts AND o.order_ts < placed.active_to
LEFT JOIN dim_restaurants reported
    ON reported.restaurant_id = o.restaurant_id
    AND reported.active_from <= TIMESTAMP '2024-03-15 19:00:00'
    AND reported.active_to > TIMESTAMP '2024-03-15 19:00:00'

SELECT order_key, update_ts, lag(update_ts) OVER versions AS previous_ts,
       lag(final_status) OVER versions AS old_status, final_status AS new_status,
       final_status IS DISTINCT FROM old_status AS status_changed,
       order_date IS DISTINCT FROM lag(order_date) OVER versions AS date_changed,
       user_id IS DISTINCT FROM lag(user_id) OVER versions AS user_changed,
       restaurant_id IS DISTINCT FROM lag(restaurant_id) OVER versions AS restaurant_changed,
       order_items IS DISTINCT FROM lag(order_items) OVER versions AS items_changed
FROM (SELECT DISTINCT * FROM order_versions)
WINDOW versions AS (PARTITION BY order_key ORDER BY update_ts)
QUALIFY previous_ts IS NOT NULL
    AND (status_changed OR date_changed OR user_changed OR restaurant_changed OR items_changed)

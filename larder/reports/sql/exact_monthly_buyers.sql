SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant, month) + 1] AS level,
       coalesce(restaurant, '') AS restaurant_id, coalesce(month, '') AS order_month,
       count(*) AS order_count, count(DISTINCT user_id) AS buyers
FROM (
    SELECT restaurant_id AS restaurant, strftime(order_ts, '%Y-%m') AS month, user_id
    FROM current_orders
    WHERE final_status = 'CLOSED' AND order_ts IS NOT NULL AND restaurant_id IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY CUBE (restaurant, month)

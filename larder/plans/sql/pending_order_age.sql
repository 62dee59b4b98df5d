WITH waiting AS (
    SELECT 1 AS run_no, TIMESTAMP '2024-03-15 19:00:00' AS as_of, o.*, user_missing, time_missing, restaurant_missing
    FROM late_dimension_rows l
    JOIN early_staged_orders o ON o.order_key = l.order_key
    UNION ALL
    SELECT 2, TIMESTAMP '2024-04-22', o.*, u.user_id IS NULL, t.ts IS NULL, r.version_no IS NULL
    FROM staged_orders o
    ANTI JOIN dim_orders_merge m USING (order_key)
    LEFT JOIN dim_users u ON u.user_id = o.user_id
    LEFT JOIN merged_timestamps t ON t.ts = o.order_ts
    LEFT JOIN dim_restaurants_merge r
        ON r.restaurant_id = o.restaurant_id AND r.active_from <= o.order_ts AND o.order_ts < r.active_to
    WHERE o.final_status IS NOT NULL
)
SELECT run_no,
       CASE WHEN user_id IS NULL OR restaurant_id IS NULL OR coalesce(year(order_ts), 0) NOT BETWEEN 2022 AND 2499
            THEN 'bad_document' WHEN time_missing THEN 'unfinished' ELSE 'late_dimension' END AS cause,
       user_missing, time_missing, restaurant_missing,
       greatest((epoch_us(as_of) - epoch_us(update_ts)) // 86400000000, 0)::INTEGER AS age_days,
       count(*) AS order_count
FROM waiting
GROUP BY ALL

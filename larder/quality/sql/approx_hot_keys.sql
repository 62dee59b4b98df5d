SELECT key_kind, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY key_kind))::BIGINT AS total_rows
FROM (
    SELECT 'restaurant' AS key_kind, restaurant_id AS key_value FROM order_versions
    UNION ALL SELECT 'user', user_id FROM order_versions
    UNION ALL SELECT 'courier', courier_id FROM delivery_payloads
)
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
QUALIFY estimated_rows * 100 >= total_rows

SELECT *, count(*) AS row_count
FROM (
    SELECT 'sale_line' AS check_name, order_key AS key_1, product_id AS key_2 FROM current_order_lines
    UNION ALL SELECT 'delivery', delivery_id, '' FROM delivery_payloads
    UNION ALL SELECT 'delivery_order', delivery_id, order_id FROM delivery_payloads
    UNION ALL
    SELECT 'courier_snapshot', courier_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') FROM courier_payloads
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

SELECT restaurant_id, item.id AS product_id, item.name AS product_name, item.price, min(update_ts) AS first_seen
FROM (SELECT restaurant_id, update_ts, unnest(order_items) AS item FROM order_versions)
WHERE restaurant_id IS NOT NULL AND item.id IS NOT NULL AND item.name IS NOT NULL
  AND try_cast(round(item.price, 2) AS DECIMAL(14, 2)) >= 0
GROUP BY ALL

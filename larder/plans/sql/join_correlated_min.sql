SELECT r._id AS restaurant_id, min(r.update_ts) AS first_written,
       (SELECT min(o.order_ts) FROM current_orders o WHERE o.restaurant_id = r._id) AS first_order_ts
FROM restaurant_docs r
GROUP BY r._id

SELECT restaurant_id, version_no, restaurant_name,
       if(version_no = 1, least(active_from, first_order), active_from) AS active_from, active_to
FROM restaurant_name_history h
LEFT JOIN (SELECT restaurant_id, min(order_ts) AS first_order FROM staged_orders GROUP BY ALL) o
    USING (restaurant_id)

SELECT r.*,
       CASE WHEN e.restaurant_id IS NULL THEN 'inserted'
            WHEN r IS DISTINCT FROM e THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_restaurants r
LEFT JOIN early_current_restaurants e ON e.restaurant_id = r.restaurant_id

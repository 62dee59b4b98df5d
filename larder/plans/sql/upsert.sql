SELECT o.order_key, if(e.order_key IS NULL, o.restaurant_id, e.restaurant_id) AS restaurant_id,
       o.final_status AS order_status,
       CASE WHEN e.order_key IS NULL THEN 'inserted'
            WHEN e.final_status IS DISTINCT FROM o.final_status THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_orders o
LEFT JOIN early_current_orders e ON e.order_key = o.order_key

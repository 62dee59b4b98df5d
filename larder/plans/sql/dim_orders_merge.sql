SELECT r.*, 'inserted' AS action FROM merged_resolved_orders r ANTI JOIN early_dim_orders e USING (order_key)
UNION ALL
SELECT e.* EXCLUDE (order_status), coalesce(r.order_status, e.order_status),
       if(r.order_status <> e.order_status, 'updated', 'unchanged')
FROM early_dim_orders e
LEFT JOIN merged_resolved_orders r ON r.order_key = e.order_key

SELECT o.* EXCLUDE (action) FROM dim_orders_merge o ANTI JOIN restated_keys k USING (order_key)
UNION ALL
SELECT o.* FROM merged_resolved_orders o SEMI JOIN restated_keys k USING (order_key)

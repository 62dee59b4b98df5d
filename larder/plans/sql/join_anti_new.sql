SELECT order_key, o.update_ts, o.final_status AS order_status
FROM current_orders o
ANTI JOIN early_order_versions e USING (order_key)

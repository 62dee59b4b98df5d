SELECT l.* FROM current_order_lines l SEMI JOIN staged_orders o USING (order_key)

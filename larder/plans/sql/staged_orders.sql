SELECT * FROM current_orders WHERE update_ts > TIMESTAMP '2022-01-01' AND length(order_key) <= 100

SELECT * FROM order_docs WHERE update_ts < TIMESTAMP '2024-03-15 19:00:00'

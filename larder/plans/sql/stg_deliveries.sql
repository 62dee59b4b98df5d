SELECT delivery_id AS object_id, order_ts AS update_ts, payload AS object_value FROM staged_deliveries

SELECT courier_id, courier_name, TIMESTAMP '2024-04-22' AS loaded_at FROM staged_couriers

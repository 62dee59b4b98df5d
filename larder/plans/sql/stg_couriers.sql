SELECT courier_id AS object_id, payload AS object_value FROM staged_couriers

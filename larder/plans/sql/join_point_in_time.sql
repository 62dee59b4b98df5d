SELECT d.delivery_id, d.order_ts, d.delivery_ts, d.courier_id, c.version_no AS courier_version, c.courier_name
FROM staged_deliveries d
JOIN dim_couriers c
    ON c.courier_id = d.courier_id AND c.active_from <= d.delivery_ts AND d.delivery_ts < c.active_to

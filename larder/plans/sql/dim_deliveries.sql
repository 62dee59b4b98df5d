SELECT d.delivery_id AS delivery_key, d.courier_id, c.version_no AS courier_version, d.delivery_ts
FROM staged_deliveries d
JOIN dim_couriers c
    ON c.courier_id = d.courier_id AND c.active_from <= d.delivery_ts AND d.delivery_ts < c.active_to
WHERE year(d.delivery_ts) BETWEEN 2022 AND 2499
QUALIFY row_number() OVER (PARTITION BY d.delivery_id ORDER BY d.order_ts) = 1

SELECT order_key, o.final_status AS order_status,
       count(DISTINCT d.delivery_id) AS delivery_count, count(DISTINCT d.courier_id) AS courier_count,
       CASE WHEN count(o.update_ts) = 0 THEN 'unknown_order'
            WHEN o.final_status = 'CLOSED' AND delivery_count = 0 THEN 'not_delivered'
            WHEN o.final_status IS DISTINCT FROM 'CLOSED' AND delivery_count > 0 THEN 'not_closed'
            WHEN delivery_count > 1 THEN 'several_deliveries' END AS problem
FROM current_orders o
FULL JOIN (
    SELECT order_id AS order_key, delivery_id, courier_id FROM delivery_payloads
    WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL
) d USING (order_key)
GROUP BY order_key, o.final_status
HAVING problem IS NOT NULL

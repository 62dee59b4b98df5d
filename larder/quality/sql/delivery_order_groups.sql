WITH RECURSIVE links AS (
    SELECT DISTINCT delivery_id, order_id FROM delivery_payloads
    WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL
), reachable(order_id, other) AS (
    SELECT order_id, order_id FROM links
    UNION
    SELECT r.order_id, b.order_id
    FROM reachable r JOIN links a ON a.order_id = r.other JOIN links b USING (delivery_id)
), members AS (
    SELECT order_id, min(other) AS group_key FROM reachable GROUP BY order_id
), sizes AS (
    SELECT group_key, count(DISTINCT order_id) AS order_count, count(DISTINCT delivery_id) AS delivery_count,
           count(*) AS link_count
    FROM links JOIN members USING (order_id)
    GROUP BY group_key
)
SELECT order_id AS order_key, sizes.* FROM members JOIN sizes USING (group_key)

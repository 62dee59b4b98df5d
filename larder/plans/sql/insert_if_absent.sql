SELECT delivery_id, feed_seq, order_id, courier_id,
       if(fetched_at < TIMESTAMP '2024-03-15 19:00:00', 'unchanged', 'inserted') AS action
FROM delivery_payloads
WHERE delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY action = 'inserted', feed_seq) = 1

WITH taken AS (
    SELECT delivery_id AS object_id, order_ts AS update_ts, arg_max(payload, feed_seq) AS object_value
    FROM delivery_payloads
    WHERE fetched_at >= TIMESTAMP '2024-03-15 19:00:00' AND length(delivery_id) <= 100
      AND order_ts >= (
          SELECT greatest(max(update_ts) - INTERVAL 3 DAY, TIMESTAMP '2022-01-01') FROM early_stg_deliveries)
    GROUP BY ALL
)
SELECT object_id, update_ts, coalesce(t.object_value, e.object_value) AS object_value,
       CASE WHEN e.object_value IS NULL THEN 'inserted'
            WHEN e.object_value <> t.object_value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM early_stg_deliveries e
FULL JOIN taken t USING (object_id, update_ts)

WITH runs(run_no, cut) AS (
    VALUES (1, TIMESTAMP '2024-02-01'), (2, TIMESTAMP '2024-03-15 19:00:00'),
           (3, TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity')
), visible_ids AS (
    SELECT run_no, min(id) AS below FROM runs LEFT JOIN bonus_outbox e ON e.event_ts >= cut GROUP BY ALL
), so_far AS (
    SELECT 'bonus_outbox' AS source_table, run_no, count(id) AS seen,
           coalesce(max(id), -1) AS last_loaded_id, NULL::TIMESTAMP AS last_loaded_ts
    FROM visible_ids LEFT JOIN stg_bonus_events e ON coalesce(e.id < below, true)
    GROUP BY run_no
    UNION ALL
    SELECT 'order_docs', run_no, count(_id), NULL, coalesce(max(update_ts), TIMESTAMP '2022-01-01')
    FROM runs LEFT JOIN order_docs o ON o.update_ts < cut AND o.update_ts > TIMESTAMP '2022-01-01'
    GROUP BY run_no
)
SELECT source_table, run_no,
       seen - lag(seen, 1, 0) OVER (PARTITION BY source_table ORDER BY run_no) AS rows_read,
       last_loaded_id, last_loaded_ts
FROM so_far

WITH opened AS (
    SELECT s.courier_id, coalesce(e.version_no, 0) + 1 AS version_no, s.courier_name,
           if(e.version_no IS NULL, TIMESTAMP '2022-01-01', TIMESTAMP '2024-04-22') AS active_from,
           TIMESTAMP '2099-12-31' AS active_to, 'inserted' AS action
    FROM staged_couriers s
    LEFT JOIN early_dim_couriers e ON e.courier_id = s.courier_id AND e.active_to = TIMESTAMP '2099-12-31'
    WHERE s.courier_name IS NOT NULL AND s.courier_name IS DISTINCT FROM e.courier_name
)
SELECT * FROM opened
UNION ALL
SELECT courier_id, e.version_no, e.courier_name, e.active_from, coalesce(o.active_from, e.active_to),
       if(o.active_from IS NULL, 'unchanged', 'closed')
FROM early_dim_couriers e
LEFT JOIN (SELECT courier_id, version_no - 1 AS version_no, active_from FROM opened) o
    USING (courier_id, version_no)

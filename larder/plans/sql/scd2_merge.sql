SELECT _id AS user_id, (row_number() OVER versions)::INTEGER AS version_no,
       name AS user_name, login AS user_login, update_ts AS active_from,
       coalesce(lead(update_ts) OVER versions, TIMESTAMP '2099-12-31') AS active_to,
       lead(update_ts) OVER versions IS NULL AS is_current,
       CASE WHEN update_ts >= TIMESTAMP '2024-03-15 19:00:00' THEN 'inserted'
            WHEN lead(update_ts) OVER versions >= TIMESTAMP '2024-03-15 19:00:00' THEN 'closed'
            ELSE 'unchanged' END AS action
FROM (
    SELECT * FROM user_docs
    WHERE name IS NOT NULL AND login IS NOT NULL
    QUALIFY (name, login) IS DISTINCT FROM lag((name, login)) OVER (PARTITION BY _id ORDER BY update_ts)
)
WINDOW versions AS (PARTITION BY _id ORDER BY update_ts)

WITH latest AS (
    SELECT *, update_ts >= TIMESTAMP '2024-03-15 19:00:00' AS in_batch
    FROM user_docs
    WHERE name IS NOT NULL AND login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, in_batch ORDER BY update_ts DESC) = 1
)
SELECT b._id AS user_id, b.name AS user_name, b.login AS user_login,
       s.name AS stored_name, s.login AS stored_login
FROM latest b
LEFT JOIN latest s ON s._id = b._id AND NOT s.in_batch
WHERE b.in_batch

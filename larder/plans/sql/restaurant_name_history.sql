SELECT _id AS restaurant_id, (row_number() OVER versions)::INTEGER AS version_no,
       name AS restaurant_name, update_ts AS active_from,
       coalesce(lead(update_ts) OVER versions, TIMESTAMP '2099-12-31') AS active_to
FROM (
    SELECT * FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY _id ORDER BY update_ts)
)
WINDOW versions AS (PARTITION BY _id ORDER BY update_ts)

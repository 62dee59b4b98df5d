WITH listed AS (
    SELECT courier_id, fetched_at, arg_max(courier_name, feed_seq) AS courier_name
    FROM courier_payloads
    WHERE length(courier_id) <= 100 AND courier_name IS NOT NULL
    GROUP BY courier_id, fetched_at
), renames AS (
    SELECT * FROM listed
    QUALIFY courier_name IS DISTINCT FROM lag(courier_name) OVER (PARTITION BY courier_id ORDER BY fetched_at)
)
SELECT courier_id, (row_number() OVER versions)::INTEGER AS version_no, courier_name,
       if(version_no = 1, TIMESTAMP '2022-01-01', fetched_at) AS active_from,
       coalesce(lead(fetched_at) OVER versions, TIMESTAMP '2099-12-31') AS active_to
FROM renames
WINDOW versions AS (PARTITION BY courier_id ORDER BY fetched_at)

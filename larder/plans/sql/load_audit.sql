WITH offered AS (
    SELECT 'stg_orders' AS load_name, update_ts AS arrived, [_id] AS key, epoch_us(update_ts) AS position,
           update_ts::VARCHAR AS content, length(_id) <= 100 AND update_ts > TIMESTAMP '2022-01-01' AS taken
    FROM order_docs
    UNION ALL
    SELECT 'stg_couriers', fetched_at, [courier_id], feed_seq, payload, length(courier_id) <= 100
    FROM courier_payloads
    UNION ALL
    SELECT 'stg_deliveries', fetched_at, [delivery_id, order_ts::VARCHAR], feed_seq, payload,
           length(delivery_id) <= 100 AND order_ts >= TIMESTAMP '2022-01-01'
    FROM delivery_payloads
), numbered AS (
    SELECT *, if(arrived < TIMESTAMP '2024-03-15 19:00:00', 1, 2) AS run_no FROM offered
), reads AS (
    SELECT load_name, run_no, count(*) AS rows_read, count(*) FILTER (taken IS NOT TRUE) AS rows_rejected
    FROM numbered GROUP BY ALL
), winners AS (
    SELECT load_name, run_no, key, arg_max(content, position) AS latest,
           lag(arg_max(content, position)) OVER (PARTITION BY load_name, key ORDER BY run_no) AS earlier
    FROM numbered WHERE taken GROUP BY load_name, run_no, key
), writes AS (
    SELECT load_name, run_no, count(*) FILTER (earlier IS NULL) AS inserted,
           count(*) FILTER (earlier <> latest) AS updated, count(*) FILTER (earlier = latest) AS unchanged
    FROM winners GROUP BY ALL
)
SELECT load_name, run_no, coalesce(rows_read, 0) AS rows_read, coalesce(rows_rejected, 0) AS rows_rejected,
       coalesce(w.inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(unchanged, 0) AS unchanged,
       coalesce(sum(w.inserted) OVER (PARTITION BY load_name ORDER BY run_no), 0)::BIGINT AS rows_stored
FROM (
    SELECT load_name, unnest([1, 2]) AS run_no
    FROM (VALUES ('stg_orders'), ('stg_couriers'), ('stg_deliveries')) loads(load_name)
)
LEFT JOIN reads USING (load_name, run_no)
LEFT JOIN writes w USING (load_name, run_no)

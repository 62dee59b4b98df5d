SELECT (position // 10000 + 1)::INTEGER AS batch_no, count(*)::INTEGER AS row_count,
       arg_min(update_ts, position) AS first_ts, arg_min(_id, position) AS first_id,
       arg_max(update_ts, position) AS last_ts, arg_max(_id, position) AS last_id
FROM (
    SELECT update_ts, _id, row_number() OVER (ORDER BY update_ts, _id) - 1 AS position
    FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01'
    GROUP BY update_ts, _id
)
GROUP BY ALL

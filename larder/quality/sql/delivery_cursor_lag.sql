SELECT fetched_at::DATE AS fetch_date, count(*) AS record_count, count(*) FILTER (micros > 0) AS late_count,
       count(*) FILTER (micros > 3600e6) AS over_1_hour, count(*) FILTER (micros > 86400e6) AS over_1_day,
       count(*) FILTER (micros > 3 * 86400e6) AS over_3_days,
       greatest(max(micros), 0) // 1000000 AS max_lag_seconds
FROM (
    SELECT fetched_at, epoch_us(max(order_ts) OVER earlier_polls) - epoch_us(order_ts) AS micros
    FROM (
        SELECT order_ts, min(fetched_at) AS fetched_at
        FROM delivery_payloads
        WHERE delivery_id IS NOT NULL AND order_ts >= TIMESTAMP '2022-01-01'
        GROUP BY delivery_id, order_ts
    )
    WINDOW earlier_polls AS (ORDER BY epoch_us(fetched_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL

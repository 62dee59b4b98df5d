SELECT delivery_id, courier_id, order_month, rate,
       (round((sum(rate) OVER month * 100)::BIGINT / count(*) OVER month)::BIGINT * 0.01)
           ::DECIMAL(4, 2) AS rate_avg
FROM last_ratings
WINDOW month AS (PARTITION BY courier_id, order_month)

SELECT ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
       ts::DATE AS date, strftime(ts, '%H:%M:%S.%f') AS time
FROM (
    SELECT order_ts AS ts FROM staged_orders WHERE final_status IN ('CLOSED', 'CANCELLED')
    UNION
    SELECT delivery_ts FROM staged_deliveries
)
WHERE year(ts) BETWEEN 2022 AND 2499

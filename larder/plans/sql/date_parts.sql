SELECT DISTINCT order_ts AS ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
       day(ts)::INTEGER AS day, ts::DATE AS date, strftime(ts, '%H:%M:%S.%f') AS time
FROM order_versions
WHERE year(order_ts) BETWEEN 2022 AND 2499

WITH closed AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM dim_orders
    WHERE order_status = 'CLOSED'
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, count(*) AS order_count, cohort_size,
       active_users / cohort_size AS retention
FROM closed
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM closed GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

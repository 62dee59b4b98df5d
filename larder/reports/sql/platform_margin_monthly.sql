WITH months AS (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS order_month,
           count(*) FILTER (order_status = 'CLOSED') AS closed_orders,
           coalesce(sum(total) FILTER (order_status = 'CLOSED'), 0) * 0.25 AS fee,
           coalesce(sum(pay), 0) AS cost,
           coalesce(sum(pay) FILTER (order_status <> 'CLOSED'), 0) AS unearned
    FROM dim_orders o
    JOIN (SELECT order_key, sum(total_sum) AS total FROM fact_product_sales GROUP BY ALL) USING (order_key)
    LEFT JOIN (SELECT order_key, sum(order_pay) AS pay FROM courier_order_pay GROUP BY ALL) USING (order_key)
    GROUP BY ALL
)
SELECT restaurant_id, order_month, closed_orders, round(fee, 2)::DECIMAL(28, 2) AS fee_sum,
       round(cost, 2)::DECIMAL(28, 2) AS courier_pay, round(unearned, 2)::DECIMAL(28, 2) AS unearned_pay,
       round(fee - cost, 2)::DECIMAL(28, 2) AS margin
FROM months

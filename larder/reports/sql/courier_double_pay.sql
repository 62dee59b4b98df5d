WITH numbered AS (
    SELECT order_month, order_pay, count(*) OVER (PARTITION BY order_key) > 1 AS repeated,
           row_number() OVER (PARTITION BY order_key ORDER BY delivery_ts, delivery_key) AS nth
    FROM courier_order_pay
    JOIN dim_deliveries USING (delivery_key)
)
SELECT order_month, count(*) FILTER (nth = 2) AS order_count, count(*) FILTER (repeated) AS delivery_count,
       round(sum(order_pay) FILTER (repeated), 2)::DECIMAL(28, 2) AS pay_sum,
       round(sum(order_pay) FILTER (nth > 1), 2)::DECIMAL(28, 2) AS extra_pay,
       round(sum(order_pay), 2)::DECIMAL(28, 2) AS month_pay
FROM numbered
GROUP BY order_month
HAVING order_count > 0

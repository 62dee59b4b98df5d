SELECT delivery_id, courier_id, order_total,
       CASE WHEN sum(rate) OVER month < 4 * count(*) OVER month THEN 1
            WHEN sum(rate) OVER month < 4.5 * count(*) OVER month THEN 2
            WHEN sum(rate) OVER month < 4.9 * count(*) OVER month THEN 3
            ELSE 4 END AS tier,
       greatest(order_total * [0.05, 0.07, 0.08, 0.10][tier], [100, 150, 175, 200][tier])
           ::DECIMAL(28, 4) AS order_pay,
       order_total * [0.05, 0.07, 0.08, 0.10][tier] < order_pay AS minimum_applied
FROM last_ratings d
JOIN current_order_totals o ON o.order_key = d.order_id
WINDOW month AS (PARTITION BY courier_id, order_month)

SELECT *,
       CASE WHEN sum(rate) OVER month < 4 * count(*) OVER month THEN 1
            WHEN sum(rate) OVER month < 4.5 * count(*) OVER month THEN 2
            WHEN sum(rate) OVER month < 4.9 * count(*) OVER month THEN 3
            ELSE 4 END AS tier,
       order_total * [0.05, 0.07, 0.08, 0.10][tier] AS percentage,
       [100, 150, 175, 200][tier] AS minimum,
       greatest(percentage, minimum) AS order_pay
FROM paid_deliveries
WINDOW month AS (PARTITION BY courier_id, order_month)

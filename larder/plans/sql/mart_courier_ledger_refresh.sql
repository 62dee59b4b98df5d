WITH priced AS (
    SELECT f.*, d.courier_id, c.version_no, c.courier_name, o.order_ts, s.order_total,
           CASE WHEN sum(rate) OVER month < 4 * count(*) OVER month THEN greatest(order_total * 0.05, 100)
                WHEN sum(rate) OVER month < 4.5 * count(*) OVER month THEN greatest(order_total * 0.07, 150)
                WHEN sum(rate) OVER month < 4.9 * count(*) OVER month THEN greatest(order_total * 0.08, 175)
                ELSE greatest(order_total * 0.10, 200) END AS order_pay
    FROM fact_order_deliveries_append f
    JOIN merged_deliveries d USING (delivery_key)
    JOIN dim_orders_merge o USING (order_key)
    JOIN (SELECT order_key, sum(total_sum) AS order_total FROM fact_product_sales_append GROUP BY ALL) s
        USING (order_key)
    JOIN dim_couriers c ON c.courier_id = d.courier_id AND c.version_no = d.courier_version
    WINDOW month AS (PARTITION BY d.courier_id, date_trunc('month', o.order_ts))
), computed AS (
    SELECT courier_id, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
           arg_max(courier_name, version_no) AS courier_name,
           count(*)::INTEGER AS orders_count,
           sum(order_total) AS orders_total_sum,
           (round((sum(rate) * 100)::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(4, 2) AS rate_avg,
           round(sum(order_total) * 0.25, 2) AS order_processing_fee,
           round(sum(order_pay), 2) AS courier_order_sum,
           sum(tip_sum) AS courier_tips_sum,
           round(sum(order_pay) + sum(tip_sum) * 0.95, 2) AS courier_reward_sum
    FROM priced
    GROUP BY ALL
), fresh AS (
    SELECT courier_id, settlement_year, settlement_month, courier_name, orders_count,
           orders_total_sum::DECIMAL(14, 2) AS orders_total_sum, rate_avg,
           COLUMNS('_fee$|^courier_.*_sum$')::DECIMAL(14, 2)
    FROM computed
    WHERE length(courier_name) <= 100 AND COLUMNS('_(sum|fee)$') < 1000000000000
)
SELECT f.*,
       CASE WHEN e.orders_count IS NULL THEN 'inserted' WHEN f = e THEN 'unchanged' ELSE 'updated' END AS action,
       (f.courier_reward_sum - coalesce(e.courier_reward_sum, 0))::DECIMAL(14, 2) AS reward_change
FROM fresh f
LEFT JOIN early_mart_courier_ledger e USING (courier_id, settlement_year, settlement_month)
UNION ALL
SELECT e.*, 'stale', 0
FROM early_mart_courier_ledger e
ANTI JOIN fresh f USING (courier_id, settlement_year, settlement_month)

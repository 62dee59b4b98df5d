WITH months AS (
    SELECT DISTINCT date_trunc('month', order_ts)::DATE AS period
    FROM (SELECT * EXCLUDE (action) FROM dim_orders_merge UNION ALL SELECT * FROM restated_dim_orders) o
    SEMI JOIN restated_keys k USING (order_key)
), amounts(restated, load_name, moment, amount) AS (
    SELECT false, 'fact_product_sales', order_ts, total_sum
    FROM fact_product_sales_append JOIN dim_orders_merge USING (order_key)
    UNION ALL
    SELECT false, 'fact_order_deliveries', order_ts, tip_sum
    FROM fact_order_deliveries_append JOIN dim_orders_merge USING (order_key)
    UNION ALL
    SELECT false, 'mart_settlement', settlement_date, restaurant_reward_sum FROM mart_settlement_refresh
    UNION ALL
    SELECT false, 'mart_courier_ledger', make_date(settlement_year, settlement_month, 1), courier_reward_sum
    FROM mart_courier_ledger_refresh
    UNION ALL
    SELECT true, 'fact_product_sales', order_ts, total_sum
    FROM restated_fact_product_sales JOIN restated_dim_orders USING (order_key)
    UNION ALL
    SELECT true, 'fact_order_deliveries', order_ts, tip_sum
    FROM restated_fact_order_deliveries JOIN restated_dim_orders USING (order_key)
    UNION ALL
    SELECT true, 'mart_settlement', settlement_date, restaurant_reward_sum FROM restated_mart_settlement
    UNION ALL
    SELECT true, 'mart_courier_ledger', make_date(settlement_year, settlement_month, 1), courier_reward_sum
    FROM restated_mart_courier_ledger
), dated AS (
    SELECT a.*, date_trunc('month', moment)::DATE AS period, restated = (m.period IS NOT NULL) AS remains
    FROM amounts a
    LEFT JOIN months m ON m.period = date_trunc('month', moment)::DATE
)
SELECT load_name, period, count(*) FILTER (NOT restated) AS rows_before, count(*) FILTER (remains) AS rows_after,
       coalesce(sum(amount) FILTER (NOT restated), 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(sum(amount) FILTER (remains), 0)::DECIMAL(28, 2) AS amount_after
FROM dated
GROUP BY load_name, period

SELECT table_name, period, count(*) AS row_count, count(DISTINCT payee) AS payee_count,
       sum(fee)::DECIMAL(28, 2) AS fee_sum, sum(reward)::DECIMAL(28, 2) AS reward_sum
FROM (
    SELECT 'dm_settlement_report' AS table_name, date_trunc('month', settlement_date)::DATE AS period,
           restaurant_id AS payee, order_processing_fee AS fee, restaurant_reward_sum AS reward
    FROM mart_settlement
    UNION ALL
    SELECT 'dm_courier_ledger', make_date(settlement_year, settlement_month, 1),
           courier_id, order_processing_fee, courier_reward_sum
    FROM mart_courier_ledger
)
GROUP BY ALL

WITH computed AS (
    SELECT 'settlement' AS mart, restaurant_id AS payee_id, settlement_date AS period,
           restaurant_name AS name, orders_count, restaurant_reward_sum AS reward,
           greatest(orders_total_sum, orders_bonus_payment_sum, orders_bonus_granted_sum) AS largest
    FROM unchecked_settlement
    UNION ALL
    SELECT 'ledger', courier_id, make_date(settlement_year, settlement_month, 1), courier_name, orders_count,
           courier_reward_sum, greatest(orders_total_sum, courier_tips_sum, courier_reward_sum)
    FROM unchecked_ledger
)
SELECT * FROM (
    SELECT mart, payee_id, period, unnest([
        CASE WHEN reward < 0 THEN 'reward_negative' END,
        CASE WHEN length(name) > 100 THEN 'name_length' END,
        CASE WHEN length(payee_id) > 100 THEN 'id_length' END,
        CASE WHEN largest >= 1000000000000 THEN 'amount_overflow' END]) AS rule,
        orders_count, reward::DECIMAL(28, 2) AS reward_sum
    FROM computed
)
WHERE rule IS NOT NULL

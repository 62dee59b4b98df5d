WITH signed AS (
    SELECT -1 AS side, * EXCLUDE (action, reward_change) FROM mart_settlement_refresh
    UNION ALL
    SELECT 1, * FROM mart_settlement
)
SELECT restaurant_id, settlement_date,
       CASE sum(side) WHEN -1 THEN 'only_kept' WHEN 1 THEN 'only_rebuilt' ELSE 'changed' END AS drift,
       max(restaurant_reward_sum) FILTER (side = -1) AS kept_reward,
       max(restaurant_reward_sum) FILTER (side = 1) AS rebuilt_reward,
       sum(side * orders_count)::INTEGER AS orders_diff,
       sum(side * orders_total_sum)::DECIMAL(14, 2) AS total_diff,
       sum(side * orders_bonus_payment_sum)::DECIMAL(14, 2) AS bonus_payment_diff,
       sum(side * orders_bonus_granted_sum)::DECIMAL(14, 2) AS bonus_granted_diff,
       sum(side * order_processing_fee)::DECIMAL(14, 2) AS fee_diff,
       sum(side * restaurant_reward_sum)::DECIMAL(14, 2) AS reward_diff
FROM signed
GROUP BY restaurant_id, settlement_date
HAVING [orders_diff, total_diff, bonus_payment_diff, bonus_granted_diff, fee_diff, reward_diff] <> [0, 0, 0, 0, 0, 0]

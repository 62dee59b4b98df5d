WITH months AS (
    SELECT restaurant_id, date_trunc('month', settlement_date)::DATE AS period,
           arg_max(d.restaurant_name, settlement_date) AS restaurant_name, count(*)::INTEGER AS day_count,
           sum(d.orders_count)::BIGINT AS orders_count, sum(orders_total_sum)::DECIMAL(28, 2) AS total_sum,
           sum(order_processing_fee)::DECIMAL(28, 2) AS fee_sum,
           sum(restaurant_reward_sum)::DECIMAL(28, 2) AS reward_sum
    FROM mart_settlement d
    GROUP BY ALL
)
SELECT m.*,
       (SELECT sum(y.reward_sum)::DECIMAL(28, 2) FROM months y
        WHERE y.restaurant_id = m.restaurant_id AND year(y.period) = year(m.period) AND y.period <= m.period
       ) AS reward_year_to_date,
       p.reward_sum AS previous_reward
FROM months m
LEFT JOIN months p ON p.restaurant_id = m.restaurant_id AND p.period + INTERVAL 1 MONTH = m.period

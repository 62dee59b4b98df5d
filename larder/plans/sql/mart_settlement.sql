SELECT restaurant_id, settlement_date, restaurant_name, orders_count, COLUMNS('_(sum|fee)$')::DECIMAL(14, 2)
FROM unchecked_settlement
WHERE restaurant_reward_sum >= 0 AND length(restaurant_id) <= 100 AND length(restaurant_name) <= 100
  AND COLUMNS('_(sum|fee)$') < 1000000000000

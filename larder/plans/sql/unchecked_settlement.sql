SELECT s.restaurant_id, s.order_ts::DATE AS settlement_date,
       arg_max(r.restaurant_name, r.version_no) AS restaurant_name,
       count(DISTINCT order_key)::INTEGER AS orders_count,
       sum(total_sum) AS orders_total_sum,
       sum(bonus_payment) AS orders_bonus_payment_sum,
       sum(bonus_grant) AS orders_bonus_granted_sum,
       round(sum(total_sum) * 0.25, 2) AS order_processing_fee,
       round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS restaurant_reward_sum
FROM closed_sales s
JOIN dim_restaurants r ON r.restaurant_id = s.restaurant_id AND r.version_no = s.restaurant_version
GROUP BY ALL

WITH computed AS (
    SELECT o.restaurant_id, o.order_ts::DATE AS settlement_date,
           arg_max(r.restaurant_name, r.version_no) AS restaurant_name,
           count(DISTINCT order_key)::INTEGER AS orders_count,
           sum(total_sum) AS orders_total_sum,
           sum(bonus_payment) AS orders_bonus_payment_sum,
           sum(bonus_grant) AS orders_bonus_granted_sum,
           round(sum(total_sum) * 0.25, 2) AS order_processing_fee,
           round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS restaurant_reward_sum
    FROM fact_product_sales_append s
    JOIN dim_orders_merge o USING (order_key)
    JOIN dim_restaurants_merge r ON r.restaurant_id = o.restaurant_id AND r.version_no = o.restaurant_version
    WHERE o.order_status = 'CLOSED'
    GROUP BY ALL
), fresh AS (
    SELECT restaurant_id, settlement_date, restaurant_name, orders_count,
           COLUMNS('_(sum|fee)$')::DECIMAL(14, 2)
    FROM computed
    WHERE restaurant_reward_sum >= 0 AND length(restaurant_id) <= 100 AND length(restaurant_name) <= 100
      AND COLUMNS('_(sum|fee)$') < 1000000000000
)
SELECT f.*,
       CASE WHEN e.orders_count IS NULL THEN 'inserted' WHEN f = e THEN 'unchanged' ELSE 'updated' END AS action,
       (f.restaurant_reward_sum - coalesce(e.restaurant_reward_sum, 0))::DECIMAL(14, 2) AS reward_change
FROM fresh f
LEFT JOIN early_mart_settlement e USING (restaurant_id, settlement_date)
UNION ALL
SELECT e.*, 'stale', 0 FROM early_mart_settlement e ANTI JOIN fresh f USING (restaurant_id, settlement_date)

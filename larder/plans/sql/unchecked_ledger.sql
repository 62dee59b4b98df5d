SELECT p.courier_id, year(order_month)::INTEGER AS settlement_year,
       month(order_month)::INTEGER AS settlement_month,
       arg_max(c.courier_name, c.version_no) AS courier_name,
       count(*)::INTEGER AS orders_count,
       sum(order_total) AS orders_total_sum,
       (round((sum(rate) * 100)::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(4, 2) AS rate_avg,
       round(sum(order_total) * 0.25, 2) AS order_processing_fee,
       round(sum(order_pay), 2) AS courier_order_sum,
       sum(tip_sum) AS courier_tips_sum,
       round(sum(order_pay) + sum(tip_sum) * 0.95, 2) AS courier_reward_sum
FROM priced_deliveries p
JOIN dim_couriers c ON c.courier_id = p.courier_id AND c.version_no = p.courier_version
GROUP BY ALL

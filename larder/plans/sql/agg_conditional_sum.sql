SELECT courier_id, order_month, count(*) AS delivery_count, count(*) FILTER (rate < 4) AS low_count,
       coalesce(sum(tip_sum) FILTER (rate < 4 AND tip_sum > 0), 0)::DECIMAL(28, 2) AS low_tips,
       coalesce(sum(tip_sum) FILTER (rate >= 4 AND tip_sum > 0), 0)::DECIMAL(28, 2) AS other_tips
FROM last_ratings
GROUP BY ALL

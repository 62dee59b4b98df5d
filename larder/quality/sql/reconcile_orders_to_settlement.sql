SELECT order_key,
       CASE WHEN s.final_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
            WHEN h.order_ts IS NULL THEN 'no_header'
            WHEN order_key NOT IN (SELECT order_key FROM outbox_transactions WHERE event_id > -1) THEN 'no_event'
            WHEN f.total IS NULL THEN 'no_lines'
            WHEN m.orders_count IS NULL THEN 'day_rejected'
            ELSE 'settled' END AS outcome,
       t.order_total AS ordered_sum, coalesce(f.total, 0)::DECIMAL(28, 2) AS fact_sum
FROM staged_orders s
JOIN current_order_totals t USING (order_key)
LEFT JOIN dim_orders h USING (order_key)
LEFT JOIN (SELECT order_key, sum(total_sum) AS total FROM fact_product_sales GROUP BY ALL) f USING (order_key)
LEFT JOIN mart_settlement m ON m.restaurant_id = h.restaurant_id AND m.settlement_date = h.order_ts::DATE

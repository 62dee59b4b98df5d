SELECT o.order_key, coalesce(sum(round(l.quantity * l.price, 2)), 0)::DECIMAL(28, 2) AS order_total
FROM current_orders o
LEFT JOIN current_order_lines l USING (order_key)
GROUP BY ALL

SELECT order_key, order_total, round(order_total * 0.25, 2)::DECIMAL(28, 2) AS fee,
       round(order_total * 0.75, 2)::DECIMAL(28, 2) AS after_fee
FROM current_order_totals

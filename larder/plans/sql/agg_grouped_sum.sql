SELECT order_key, count(*) AS line_count,
       sum(l.bonus_payment)::DECIMAL(29, 5) AS bonus_payment,
       sum(l.bonus_grant)::DECIMAL(29, 5) AS bonus_grant,
       sum(l.bonus_grant - l.bonus_payment)::DECIMAL(30, 5) AS balance_change
FROM outbox_payment_lines l
GROUP BY order_key

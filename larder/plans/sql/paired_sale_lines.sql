-- Every pair of an item and a payment line whose measures are all valid.
SELECT * FROM (
    SELECT i.order_key, i.product_id, i.restaurant_id, i.order_ts, i.item_no, p.event_id, p.payment_no,
           round(i.quantity)::INTEGER AS count,
           try_cast(round(i.price, 2) AS DECIMAL(14, 2)) AS price,
           try_cast(round(i.quantity * i.price, 2) AS DECIMAL(14, 2)) AS total_sum,
           try_cast(round(p.bonus_payment, 2) AS DECIMAL(14, 2)) AS bonus_payment,
           try_cast(round(p.bonus_grant, 2) AS DECIMAL(14, 2)) AS bonus_grant
    FROM current_order_lines i
    JOIN outbox_payment_lines p USING (order_key, order_date, product_id)
)
WHERE count >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0

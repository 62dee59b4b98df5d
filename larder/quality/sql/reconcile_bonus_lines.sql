WITH items AS (
    SELECT order_key, product_id, count(*) AS lines
    FROM current_order_lines WHERE final_status = 'CLOSED' GROUP BY ALL
), payments AS (
    SELECT order_key, product_id, count(*) AS lines, count(*) FILTER (p.order_date = o.order_date) AS dated
    FROM outbox_payment_lines p JOIN current_orders o USING (order_key)
    WHERE final_status = 'CLOSED' GROUP BY ALL
)
SELECT order_key, product_id, coalesce(i.lines, 0) AS item_lines, coalesce(p.lines, 0) AS payment_lines,
       coalesce(p.dated, 0) AS dated_lines,
       CASE WHEN p.lines IS NULL THEN 'no_payment' WHEN i.lines IS NULL THEN 'no_item'
            WHEN p.dated = 0 THEN 'date_mismatch' WHEN i.lines + p.lines > 2 THEN 'repeated' END AS problem
FROM items i
FULL JOIN payments p USING (order_key, product_id)
WHERE product_id IS NOT NULL AND problem IS NOT NULL

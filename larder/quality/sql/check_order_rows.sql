SELECT * FROM (
    SELECT order_key, 0 AS item_no, unnest([
        CASE WHEN final_status IS NULL THEN 'status_null' END,
        CASE WHEN user_id IS NULL THEN 'user_null' END,
        CASE WHEN restaurant_id IS NULL THEN 'restaurant_null' END,
        CASE WHEN order_ts IS NULL THEN 'date_unreadable' END,
        CASE WHEN year(order_ts) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END]) AS rule
    FROM current_orders
    UNION ALL
    SELECT order_key, item_no, unnest([
        CASE WHEN product_id IS NULL THEN 'product_id_null' END,
        CASE WHEN product_name IS NULL THEN 'product_name_null' END,
        CASE WHEN price IS NULL THEN 'price_null' END,
        CASE WHEN quantity IS NULL THEN 'quantity_null' END,
        CASE WHEN price <= -0.005 THEN 'price_negative' END,
        CASE WHEN quantity <= -0.5 THEN 'count_negative' END])
    FROM current_order_lines
)
WHERE rule IS NOT NULL

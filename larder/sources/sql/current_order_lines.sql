SELECT * EXCLUDE (order_items, item),
       item.id AS product_id, item.name AS product_name, item.price, item.quantity
FROM (
    SELECT *, unnest(order_items) AS item, generate_subscripts(order_items, 1)::INTEGER AS item_no
    FROM current_orders
)

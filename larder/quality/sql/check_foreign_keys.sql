SELECT * FROM (
    SELECT 'order_user' AS relation, order_key AS child_key, user_id AS missing_key
    FROM current_orders o ANTI JOIN user_docs p ON p._id = o.user_id
    UNION ALL
    SELECT 'order_restaurant', order_key, restaurant_id
    FROM current_orders o ANTI JOIN restaurant_docs p ON p._id = o.restaurant_id
    UNION ALL
    SELECT 'delivery_order', d.feed_seq::VARCHAR, order_id
    FROM delivery_payloads d ANTI JOIN order_docs p ON p._id = d.order_id
    UNION ALL
    SELECT 'delivery_courier', d.feed_seq::VARCHAR, d.courier_id
    FROM delivery_payloads d ANTI JOIN courier_payloads p ON p.courier_id = d.courier_id
    UNION ALL
    SELECT 'event_order', event_id::VARCHAR, order_key
    FROM outbox_transactions t ANTI JOIN order_docs p ON p._id = t.order_key
    UNION ALL
    SELECT 'account_user', id::VARCHAR, order_user_id
    FROM bonus_users a ANTI JOIN user_docs p ON p._id = a.order_user_id
)
WHERE missing_key IS NOT NULL

WITH quarantined(table_name, reason) AS (
    SELECT CASE source_table WHEN 'bonus_ranks' THEN 'bonussystem_ranks' ELSE 'deliverysystem_couriers' END, rule
    FROM check_rows
    WHERE CASE source_table WHEN 'bonus_ranks' THEN record_key NOT LIKE '-%'
                            WHEN 'courier_feed' THEN rule <> 'name_null' END
    UNION ALL
    SELECT 'deliverysystem_deliveries', rule FROM check_delivery_rows
    WHERE rule IN ('broken_json', 'delivery_id_null', 'delivery_id_length', 'order_ts_unreadable')
    UNION ALL
    SELECT 'ordersystem_orders', 'object_id_length' FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND length(_id) > 100 GROUP BY _id, update_ts
    UNION ALL
    SELECT if(length(_id) > 100, 'ordersystem_users', 'dm_users'), unnest(if(length(_id) > 100,
        ['object_id_length'], [if(name IS NULL, 'name_null', NULL), if(login IS NULL, 'login_null', NULL)]))
    FROM (SELECT DISTINCT * FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01')
    UNION ALL
    SELECT 'dm_restaurants', 'name_null' FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NULL GROUP BY _id, update_ts
    UNION ALL
    SELECT 'dm_couriers', 'name_null' FROM courier_payloads
    WHERE length(courier_id) <= 100 AND courier_name IS NULL
    UNION ALL
    SELECT 'dm_timestamps',
           CASE WHEN ts IS NULL THEN 'time_unreadable' WHEN year(ts) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END
    FROM (
        SELECT 'order', order_key, order_ts AS ts FROM staged_orders WHERE final_status IN ('CLOSED', 'CANCELLED')
        UNION
        SELECT 'delivery', delivery_id, delivery_ts FROM staged_deliveries
    )
    UNION ALL
    SELECT 'dm_products', unnest([
        if(product_id IS NULL, 'product_id_null', NULL),
        if(product_name IS NULL, 'product_name_null', NULL),
        CASE WHEN price IS NULL THEN 'price_null' WHEN price <= -0.005 THEN 'price_negative' END,
        if(abs(price) >= 999999999999.995, 'price_overflow', NULL)])
    FROM staged_order_lines l
    SEMI JOIN dim_restaurants r
        ON r.restaurant_id = l.restaurant_id AND r.active_from <= l.update_ts AND l.update_ts < r.active_to
    UNION ALL
    SELECT 'dm_orders', 'status_null' FROM staged_orders WHERE final_status IS NULL
    UNION ALL
    SELECT table_name, measure || CASE WHEN try_cast(round(amount, 2) AS DECIMAL(14, 2)) IS NULL THEN '_invalid'
                                       WHEN round(amount, 2) < 0 THEN '_negative' END
    FROM (
        SELECT 'fct_product_sales' AS table_name, unnest(['count', 'price', 'total_sum']) AS measure,
               unnest([round(quantity), price, quantity * price]) AS amount
        FROM staged_order_lines i
        SEMI JOIN (SELECT * FROM outbox_payment_lines WHERE event_id > -1) p USING (order_key, order_date, product_id)
        UNION ALL
        SELECT 'fct_product_sales', unnest(['bonus_payment', 'bonus_grant']), unnest([bonus_payment, bonus_grant])
        FROM outbox_payment_lines p SEMI JOIN staged_order_lines i USING (order_key, order_date, product_id)
        WHERE event_id > -1
        UNION ALL
        SELECT 'fct_order_deliveries', unnest(['tip_sum', 'rate']), unnest([tip_sum, abs(rate)])
        FROM staged_deliveries d
        SEMI JOIN dim_orders o ON o.order_key = d.order_id
        SEMI JOIN dim_deliveries h ON h.delivery_key = d.delivery_id
    )
    UNION ALL
    SELECT if(mart = 'ledger', 'dm_courier_ledger', 'dm_settlement_report'), rule FROM check_mart_rows
), pending(table_name, reason) AS (
    SELECT 'dm_restaurants', 'restaurant' FROM staged_orders o ANTI JOIN dim_restaurants r USING (restaurant_id)
    WHERE restaurant_id IS NOT NULL AND order_ts IS NOT NULL
    UNION ALL
    SELECT 'dm_products', 'restaurant' FROM staged_orders o
    ANTI JOIN dim_restaurants r
        ON r.restaurant_id = o.restaurant_id AND r.active_from <= o.update_ts AND o.update_ts < r.active_to
    UNION ALL
    SELECT 'dm_orders', unnest([
        if(u.user_id IS NULL, 'user', NULL),
        if(t.ts IS NULL, 'time', NULL),
        if(v.version_at_order IS NULL, 'restaurant', NULL)])
    FROM staged_orders o
    JOIN join_version_as_of v ON v.order_key = o.order_key
    LEFT JOIN dim_users u ON u.user_id = o.user_id
    LEFT JOIN dim_timestamps t ON t.ts = o.order_ts
    WHERE o.final_status IS NOT NULL
    UNION ALL
    SELECT 'dm_deliveries', unnest([if(t.ts IS NULL, 'time', NULL), if(c.courier_version IS NULL, 'courier', NULL)])
    FROM staged_deliveries d
    LEFT JOIN join_point_in_time c USING (delivery_id, order_ts)
    LEFT JOIN dim_timestamps t ON t.ts = d.delivery_ts
    UNION ALL
    SELECT 'fct_product_sales',
           unnest([if(o.order_key IS NULL, 'order', NULL), if(p.version_no IS NULL, 'product', NULL)])
    FROM first_sale_lines s
    LEFT JOIN dim_orders o ON o.order_key = s.order_key
    LEFT JOIN dim_products p
        ON p.restaurant_id = s.restaurant_id AND p.product_id = s.product_id
        AND p.active_from <= s.order_ts AND s.order_ts < p.active_to
    UNION ALL
    SELECT 'fct_order_deliveries',
           unnest([if(o.order_key IS NULL, 'order', NULL), if(h.delivery_key IS NULL, 'delivery', NULL)])
    FROM staged_deliveries d
    LEFT JOIN dim_orders o ON o.order_key = d.order_id
    LEFT JOIN dim_deliveries h ON h.delivery_key = d.delivery_id
)
SELECT table_name, held_in, reason, count(*) AS row_count
FROM (SELECT *, 'quarantine' AS held_in FROM quarantined UNION ALL SELECT *, 'pending' FROM pending)
WHERE reason IS NOT NULL
GROUP BY ALL

SELECT *, row_count AS id_count
FROM (
    SELECT 'dm_users' AS table_name, count(*) AS row_count, count(*) AS key_count FROM dim_users
    UNION ALL SELECT 'dm_restaurants', count(*), count(DISTINCT restaurant_id) FROM dim_restaurants
    UNION ALL SELECT 'dm_couriers', count(*), count(DISTINCT courier_id) FROM dim_couriers
    UNION ALL SELECT 'dm_timestamps', count(*), count(*) FROM dim_timestamps
    UNION ALL SELECT 'dm_products', count(*), count(DISTINCT (restaurant_id, product_id)) FROM dim_products
    UNION ALL SELECT 'dm_orders', count(*), count(*) FROM dim_orders
    UNION ALL SELECT 'dm_deliveries', count(*), count(*) FROM dim_deliveries
)

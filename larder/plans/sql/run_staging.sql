SELECT 'bonussystem_events' AS table_name, count(*) AS row_count,
       greatest(max(id), -1) AS last_loaded_id, NULL::TIMESTAMP AS last_loaded_ts
FROM stg_bonus_events
UNION ALL
SELECT 'bonussystem_ranks', (SELECT count(*) FROM stg_bonus_ranks), greatest(max(id), -1), NULL
FROM bonus_ranks
UNION ALL
SELECT 'bonussystem_users', count(*), greatest(max(id), -1), NULL FROM stg_bonus_users
UNION ALL
SELECT 'ordersystem_orders', count(*), NULL, greatest(max(update_ts), TIMESTAMP '2022-01-01')
FROM staged_orders
UNION ALL
SELECT 'ordersystem_restaurants', count(DISTINCT _id), NULL, greatest(max(update_ts), TIMESTAMP '2022-01-01')
FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
UNION ALL
SELECT 'ordersystem_users', count(DISTINCT _id), NULL, greatest(max(update_ts), TIMESTAMP '2022-01-01')
FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01' AND length(_id) <= 100
UNION ALL
SELECT 'deliverysystem_couriers', count(*), NULL, NULL FROM stg_couriers
UNION ALL
SELECT 'deliverysystem_deliveries', count(*), NULL, greatest(max(update_ts), TIMESTAMP '2022-01-01')
FROM stg_deliveries

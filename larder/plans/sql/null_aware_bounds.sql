SELECT restaurant_id, least(first_written, first_order_ts) AS known_from,
       greatest(known_from, TIMESTAMP '2022-01-01') AS reported_from,
       coalesce(first_order_ts, first_written) AS trading_from
FROM join_correlated_min

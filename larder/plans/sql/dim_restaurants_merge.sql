SELECT restaurant_id, version_no, r.restaurant_name, least(r.active_from, e.active_from) AS active_from,
       r.active_to,
       CASE WHEN e.active_to IS NULL THEN 'inserted'
            WHEN e.active_to <> r.active_to THEN 'closed'
            ELSE 'unchanged' END AS action,
       coalesce(r.active_from < e.active_from, false) AS backdated
FROM dim_restaurants r
LEFT JOIN early_dim_restaurants e USING (restaurant_id, version_no)

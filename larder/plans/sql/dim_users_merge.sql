SELECT u.*,
       CASE WHEN e.user_id IS NULL THEN 'inserted'
            WHEN e.user_name <> u.user_name OR e.user_login <> u.user_login THEN 'updated'
            ELSE 'unchanged' END AS action
FROM dim_users u
LEFT JOIN early_dim_users e ON e.user_id = u.user_id

SELECT o.order_key, left(sha256(strlen(user_id) || ':' || user_id), 32) AS user_sk, u.user_login
FROM staged_orders o
JOIN dim_users u USING (user_id)

-- Order documents as flat rows, repeats included.
SELECT _id AS order_key, update_ts, order_date, final_status, order_items, note,
       order_user.id AS user_id, restaurant.id AS restaurant_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(order_date AS TIMESTAMP) END AS order_ts
FROM order_docs

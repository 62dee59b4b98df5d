WITH open_versions AS (
    SELECT * FROM early_dim_products WHERE active_to = TIMESTAMP '2099-12-31'
), sightings AS (
    SELECT l.*, r.version_no AS restaurant_version, coalesce(p.version_no, 0) AS stored_versions,
           (p.product_name, p.product_price) AS stored_values
    FROM valid_product_lines l
    ANTI JOIN early_observed_product_lines seen USING (order_key, update_ts)
    JOIN dim_restaurants_merge r
        ON r.restaurant_id = l.restaurant_id AND r.active_from <= l.update_ts AND l.update_ts < r.active_to
    LEFT JOIN open_versions p ON p.restaurant_id = l.restaurant_id AND p.product_id = l.product_id
    WHERE coalesce(l.update_ts > p.active_from, true)
    QUALIFY row_number() OVER (
        PARTITION BY l.restaurant_id, l.product_id, l.update_ts ORDER BY l.order_key DESC, l.item_no) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY (product_name, product_price) IS DISTINCT FROM coalesce(
        lag((product_name, product_price)) OVER (PARTITION BY restaurant_id, product_id ORDER BY update_ts),
        stored_values)
), versions AS (
    SELECT * FROM early_dim_products
    UNION ALL
    SELECT restaurant_id, product_id,
           (stored_versions + row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY update_ts))
               ::INTEGER AS version_no,
           restaurant_version, product_name, product_price,
           if(version_no = 1, TIMESTAMP '2022-01-01', update_ts), NULL
    FROM changes
)
SELECT * EXCLUDE (active_to), coalesce(lead(active_from) OVER product, TIMESTAMP '2099-12-31') AS active_to,
       CASE WHEN v.active_to IS NULL THEN 'inserted'
            WHEN v.active_to <> lead(active_from) OVER product THEN 'closed'
            ELSE 'unchanged' END AS action
FROM versions v
WINDOW product AS (PARTITION BY restaurant_id, product_id ORDER BY version_no)

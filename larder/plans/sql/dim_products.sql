WITH sightings AS (
    SELECT * FROM observed_product_lines
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, product_id, update_ts ORDER BY order_key DESC, item_no) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY (product_name, product_price) IS DISTINCT FROM
        lag((product_name, product_price)) OVER (PARTITION BY restaurant_id, product_id ORDER BY update_ts)
)
SELECT restaurant_id, product_id, (row_number() OVER versions)::INTEGER AS version_no,
       restaurant_version, product_name, product_price,
       if(version_no = 1, TIMESTAMP '2022-01-01', update_ts) AS active_from,
       coalesce(lead(update_ts) OVER versions, TIMESTAMP '2099-12-31') AS active_to
FROM changes
WINDOW versions AS (PARTITION BY restaurant_id, product_id ORDER BY update_ts)

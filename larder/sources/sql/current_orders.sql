SELECT * FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC) = 1

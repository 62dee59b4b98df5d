SELECT _id AS restaurant_id, name AS restaurant_name, len(menu)::INTEGER AS menu_count
FROM restaurant_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1

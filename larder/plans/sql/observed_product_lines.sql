SELECT l.*, r.version_no AS restaurant_version
FROM valid_product_lines l
JOIN dim_restaurants r
    ON r.restaurant_id = l.restaurant_id AND r.active_from <= l.update_ts AND l.update_ts < r.active_to

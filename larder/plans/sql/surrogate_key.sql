WITH versions AS (
    SELECT 'users' AS dimension, user_id AS business_key, 1 AS version_no, [user_id] AS parts, action
    FROM dim_users_merge
    UNION ALL
    SELECT 'restaurants', restaurant_id, version_no, [restaurant_id, version_no::VARCHAR], action
    FROM dim_restaurants_merge
)
SELECT dimension, business_key, version_no,
       left(sha256(array_to_string([strlen(part) || ':' || part FOR part IN parts], '')), 32) AS surrogate_id,
       action <> 'inserted' AS in_first_load, if(in_first_load, surrogate_id, NULL) AS first_load_id
FROM versions

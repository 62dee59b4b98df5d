SELECT DISTINCT * FROM (
    SELECT 'user_docs' AS source_table, _id || ' ' || update_ts AS record_key, unnest([
        CASE WHEN length(_id) > 100 THEN 'object_id_length' END,
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN login IS NULL THEN 'login_null' END]) AS rule
    FROM user_docs
    UNION ALL
    SELECT 'restaurant_docs', _id || ' ' || update_ts, 'name_null' FROM restaurant_docs WHERE name IS NULL
    UNION ALL
    SELECT 'courier_feed', feed_seq::VARCHAR, unnest(if(is_broken, ['broken_json'], [
        CASE WHEN courier_id IS NULL THEN 'courier_id_null' END,
        CASE WHEN length(courier_id) > 100 THEN 'courier_id_length' END,
        CASE WHEN courier_name IS NULL THEN 'name_null' END]))
    FROM courier_payloads
    UNION ALL
    SELECT 'bonus_ranks', id::VARCHAR, unnest([
        CASE WHEN bonus_percent < 0 THEN 'bonus_percent_negative' END,
        CASE WHEN min_payment_threshold < 0 THEN 'min_payment_threshold_negative' END])
    FROM bonus_ranks
)
WHERE rule IS NOT NULL

WITH payloads AS (
    SELECT 'bonus_outbox' AS source_table, event_type AS kind, event_ts AS seen_at, doc FROM outbox_payloads
    UNION ALL SELECT 'courier_feed', '', fetched_at, if(is_broken, NULL, payload) FROM courier_payloads
    UNION ALL SELECT 'delivery_feed', '', fetched_at, if(is_broken, NULL, payload) FROM delivery_payloads
), fields AS (
    SELECT *, unnest(coalesce(json_keys(doc), [''])) AS field_name FROM payloads
)
SELECT source_table, kind, field_name,
       CASE coalesce(json_type(doc, '/' || field_name), '')
            WHEN '' THEN 'broken' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       count(*) AS row_count, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM fields
GROUP BY ALL

SELECT feed_seq, fetched_at, payload, doc IS NULL AS is_broken,
       doc ->> '_id' AS courier_id, doc ->> 'name' AS courier_name
FROM (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM courier_feed
)

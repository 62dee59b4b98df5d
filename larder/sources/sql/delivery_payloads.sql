SELECT feed_seq, fetched_at, payload, doc IS NULL AS is_broken,
       doc ->> 'delivery_id' AS delivery_id, doc ->> 'order_id' AS order_id,
       doc ->> 'courier_id' AS courier_id,
       CASE WHEN regexp_full_match(doc ->> 'order_ts', time_form)
            THEN try_cast(doc ->> 'order_ts' AS TIMESTAMP) END AS order_ts,
       CASE WHEN regexp_full_match(doc ->> 'delivery_ts', time_form)
            THEN try_cast(doc ->> 'delivery_ts' AS TIMESTAMP) END AS delivery_ts,
       try_cast(doc ->> 'rate' AS DECIMAL(38, 12)) AS exact_rate,
       try_cast(doc ->> 'tip_sum' AS DECIMAL(38, 12)) AS exact_tip,
       try_cast(round(exact_rate, 2) AS DECIMAL(4, 2)) AS rate,
       try_cast(round(exact_tip, 2) AS DECIMAL(14, 2)) AS tip_sum
FROM (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_form
    FROM delivery_feed
)

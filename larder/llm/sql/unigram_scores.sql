-- Needs a table folds (doc_id, held_out) beside the documents.
WITH tokens AS MATERIALIZED (
    SELECT row_no, doc_id, coalesce(held_out, false) AS held_out,
           unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT row_number() OVER () AS row_no, doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
        FROM documents
        LEFT JOIN folds USING (doc_id)
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out

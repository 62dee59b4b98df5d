SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1,
          'revisit', 'response') AS record_type,
       if(record_type = 'revisit', max(page_id) OVER copies, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
WINDOW copies AS (PARTITION BY payload)

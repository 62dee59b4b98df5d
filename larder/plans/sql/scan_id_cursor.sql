SELECT * FROM bonus_outbox
WHERE id > (SELECT coalesce(max(id), -1) FROM bonus_outbox WHERE event_ts < TIMESTAMP '2024-02-01')

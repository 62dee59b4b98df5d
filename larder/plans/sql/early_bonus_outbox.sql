SELECT * FROM bonus_outbox
WHERE id < ALL (SELECT id FROM bonus_outbox WHERE event_ts >= TIMESTAMP '2024-03-15 19:00:00')

SELECT count(*) AS row_count, max(id) AS last_id, max(event_ts) AS last_event_ts FROM bonus_outbox

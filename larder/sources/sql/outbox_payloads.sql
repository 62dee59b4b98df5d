SELECT *, CASE WHEN json_type(try_cast(event_value AS JSON)) = 'OBJECT' THEN event_value END AS doc
FROM bonus_outbox

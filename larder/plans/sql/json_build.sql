SELECT event_ts::DATE AS event_date, json_object('last_loaded_id', max(id))::VARCHAR AS workflow_settings
FROM bonus_outbox
GROUP BY ALL

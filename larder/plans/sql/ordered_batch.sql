SELECT id, (row_number() OVER (ORDER BY id))::INTEGER AS batch_position, event_ts, event_type, event_value
FROM scan_id_cursor
QUALIFY batch_position <= 15000

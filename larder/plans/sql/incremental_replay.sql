SELECT e.*, if(first.id IS NULL AND EXISTS (SELECT 1 FROM early_stg_bonus_events), 2, 1) AS batch_no
FROM stg_bonus_events e
LEFT JOIN early_stg_bonus_events first ON first.id = e.id

SELECT id, name, bonus_percent, min_payment_threshold
FROM bonus_ranks
WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0

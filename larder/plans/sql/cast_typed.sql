SELECT id, try_cast(doc ->> 'user_id' AS DECIMAL(18, 0))::BIGINT AS account_id,
       try_cast(doc ->> 'amount' AS DECIMAL(14, 2)) AS amount,
       try_cast(doc ->> 'valid_days' AS DECIMAL(4, 0))::INTEGER AS valid_days, event_ts::DATE AS issued_on
FROM outbox_payloads
WHERE event_type = 'coupon_issued'

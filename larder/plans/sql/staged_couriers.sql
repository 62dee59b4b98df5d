SELECT * FROM courier_payloads
WHERE length(courier_id) <= 100
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY feed_seq DESC) = 1

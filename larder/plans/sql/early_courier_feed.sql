SELECT * FROM courier_feed WHERE fetched_at < TIMESTAMP '2024-03-15 19:00:00'

SELECT * FROM early_dim_deliveries
UNION ALL
SELECT d.* FROM dim_deliveries d ANTI JOIN early_dim_deliveries e USING (delivery_key)

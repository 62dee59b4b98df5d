SELECT *, 1 AS loaded_in FROM early_fact_order_deliveries
UNION ALL
SELECT t.*, 2 FROM first_valid_tips t
ANTI JOIN early_fact_order_deliveries e USING (delivery_key, order_key)
SEMI JOIN merged_deliveries d USING (delivery_key)
SEMI JOIN dim_orders_merge o USING (order_key)

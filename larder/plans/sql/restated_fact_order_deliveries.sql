SELECT f.* EXCLUDE (loaded_in) FROM fact_order_deliveries_append f ANTI JOIN restated_keys k USING (order_key)
UNION ALL
SELECT t.* FROM first_valid_tips t
SEMI JOIN restated_keys k USING (order_key)
SEMI JOIN merged_deliveries d USING (delivery_key)
SEMI JOIN restated_dim_orders o USING (order_key)

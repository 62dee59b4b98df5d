SELECT t.* FROM first_valid_tips t
SEMI JOIN dim_deliveries d USING (delivery_key)
SEMI JOIN dim_orders o USING (order_key)

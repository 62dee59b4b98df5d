SELECT delivery_key, order_key, c.courier_name, r.restaurant_name, u.user_name,
       d.delivery_ts::DATE AS delivered_on, f.rate, f.tip_sum
FROM fact_order_deliveries f
JOIN dim_deliveries d USING (delivery_key)
JOIN dim_orders o USING (order_key)
JOIN dim_users u USING (user_id)
JOIN dim_couriers c ON c.courier_id = d.courier_id AND c.version_no = d.courier_version
JOIN dim_restaurants r ON r.restaurant_id = o.restaurant_id AND r.version_no = o.restaurant_version

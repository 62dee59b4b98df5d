SELECT p.restaurant_id, p.product_id, s.product_version, p.product_price, count(*) AS line_count,
       count(*) FILTER (s.price <> p.product_price) AS mismatch_count,
       sum(s.count * (s.price - p.product_price)::DECIMAL(28, 2))::DECIMAL(28, 2) AS difference_sum
FROM fact_product_sales s
JOIN dim_orders o ON o.order_key = s.order_key
JOIN dim_products p
    ON p.restaurant_id = o.restaurant_id AND p.product_id = s.product_id AND p.version_no = s.product_version
GROUP BY ALL
HAVING mismatch_count > 0

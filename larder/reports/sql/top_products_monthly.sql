SELECT s.restaurant_id, s.order_month,
       (row_number() OVER (
           PARTITION BY s.restaurant_id, s.order_month ORDER BY sum(s.total_sum) DESC, s.product_id
       ))::INTEGER AS place,
       s.product_id, arg_max(p.product_name, p.version_no) AS product_name,
       sum(s.total_sum)::DECIMAL(28, 2) AS revenue, sum(s.count)::BIGINT AS units,
       count(DISTINCT s.order_key) AS order_count
FROM closed_sales s
JOIN dim_products p
    ON p.restaurant_id = s.restaurant_id AND p.product_id = s.product_id AND p.version_no = s.product_version
GROUP BY s.restaurant_id, s.order_month, s.product_id
QUALIFY place <= 5

SELECT * FROM run_warehouse
WHERE layer = 'stg' OR load_name IN ('dim_users', 'dim_restaurants', 'dim_couriers')
UNION ALL SELECT 'dim_timestamps', 'dds', count(*) FROM merged_timestamps
UNION ALL SELECT 'dim_deliveries', 'dds', count(*) FROM merged_deliveries
UNION ALL SELECT 'dim_products', 'dds', count(*) FROM dim_products_merge
UNION ALL SELECT 'dim_orders', 'dds', count(*) FROM dim_orders_merge
UNION ALL SELECT 'fact_product_sales', 'dds', count(*) FROM fact_product_sales_append
UNION ALL SELECT 'fact_order_deliveries', 'dds', count(*) FROM fact_order_deliveries_append
UNION ALL SELECT 'mart_settlement', 'cdm', count(*) FROM mart_settlement_refresh
UNION ALL SELECT 'mart_courier_ledger', 'cdm', count(*) FROM mart_courier_ledger_refresh

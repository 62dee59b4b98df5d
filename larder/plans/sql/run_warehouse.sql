SELECT 'stg_' || replace(regexp_replace(table_name, '^(order|delivery)system_', ''), 'system', '') AS load_name,
       'stg' AS layer, row_count
FROM run_staging
UNION ALL SELECT replace(table_name, 'dm_', 'dim_'), 'dds', row_count FROM run_dimensions
UNION ALL SELECT 'fact_product_sales', 'dds', count(*) FROM fact_product_sales
UNION ALL SELECT 'fact_order_deliveries', 'dds', count(*) FROM fact_order_deliveries
UNION ALL SELECT 'mart_settlement', 'cdm', count(*) FROM mart_settlement
UNION ALL SELECT 'mart_courier_ledger', 'cdm', count(*) FROM mart_courier_ledger

-- Row count of each star table.
SELECT 'dim_time' AS table_name, count(*) AS rows FROM dim_time
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_retail', count(*) FROM fact_retail

SELECT 'fact_oee' AS table_name, count(*) AS row_count FROM fact_oee

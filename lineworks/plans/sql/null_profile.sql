WITH counts AS (
    SELECT 'fact_oee' AS table_name, count(*) - count(COLUMNS(*)) FROM fact_oee
    UNION ALL BY NAME SELECT 'dim_machine' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_machine
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_product
    UNION ALL BY NAME SELECT 'dim_targetspeeds' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_targetspeeds
)
SELECT * FROM counts UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))

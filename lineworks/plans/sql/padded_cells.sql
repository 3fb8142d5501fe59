-- Every name cell that starts or ends with a space.
SELECT * FROM (
    SELECT 'fact_oee' AS table_name, unnest(['machine', 'product']) AS column_name, unnest([machine, product]) AS value
    FROM fact_oee
    UNION ALL SELECT 'dim_machine', 'machine_name', machine_name FROM dim_machine
    UNION ALL SELECT 'dim_product', 'product_name', product_name FROM dim_product
)
WHERE value <> trim(value, ' ')

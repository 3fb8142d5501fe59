WITH keys AS (
    SELECT 'dim_machine' AS table_name, count(*) AS n FROM dim_machine GROUP BY machine_name
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product GROUP BY product_name
    UNION ALL SELECT 'dim_targetspeeds', count(*) FROM dim_targetspeeds GROUP BY machine, product
    UNION ALL SELECT 'fact_oee', count(*) FROM fact_oee GROUP BY machine, startdatetime, enddatetime
)
SELECT table_name, key_columns, count(*) FILTER (n > 1) AS duplicate_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, duplicate_keys = 0 AS is_candidate
FROM (VALUES ('dim_machine', 'machine_name'), ('dim_product', 'product_name'), ('dim_targetspeeds', 'machine,product'),
             ('fact_oee', 'machine,startdatetime,enddatetime')) intended(table_name, key_columns)
LEFT JOIN keys USING (table_name)
GROUP BY 1, 2

SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
           AS data_type,
       character_maximum_length::INTEGER AS max_length, ordinal_position::INTEGER AS ordinal
FROM information_schema.columns
WHERE table_name IN ('fact_oee', 'dim_machine', 'dim_product', 'dim_targetspeeds')
ORDER BY table_name, ordinal

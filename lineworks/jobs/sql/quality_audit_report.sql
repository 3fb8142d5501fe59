SELECT 'null_values' AS check_name, table_name, column_name, NULL::VARCHAR AS found_value, null_count AS finding_count
FROM {{null_profile}}
WHERE null_count > 0
UNION ALL SELECT 'duplicate_groups', 'fact_oee', NULL, NULL, duplicate_groups FROM {{duplicate_group_count}}
UNION ALL SELECT broken, 'fact_oee', NULL, NULL, n FROM {{logic_error_counts}} UNPIVOT (n FOR broken IN (COLUMNS(*)))
UNION ALL SELECT 'duplicate_key', 'dim_machine', 'machine_name', * FROM {{duplicate_machine_keys}}
UNION ALL SELECT 'duplicate_key', 'dim_product', 'product_name', * FROM {{duplicate_product_keys}}
UNION ALL SELECT 'padded_value', *, NULL FROM {{padded_values}}
UNION ALL SELECT 'orphan', 'fact_oee', 'machine', machine, NULL FROM {{orphan_machines}}
UNION ALL SELECT 'orphan', 'fact_oee', 'product', product, NULL FROM {{orphan_products}}

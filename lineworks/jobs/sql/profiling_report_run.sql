SELECT 'fact_rows' AS report_name, count(*) AS row_count FROM fact_oee
UNION ALL SELECT 'fact_overview', count(*) FROM {{fact_overview}}
UNION ALL SELECT 'machine_activity', count(*) FROM {{machine_activity}}
UNION ALL SELECT 'product_quality', count(*) FROM {{product_quality}}
UNION ALL SELECT 'fact_null_counts', count(*) FROM {{fact_null_counts}}
UNION ALL SELECT 'duplicate_rows', count(*) FROM {{duplicate_rows}}
UNION ALL SELECT 'duplicate_machine_keys', count(*) FROM {{duplicate_machine_keys}}
UNION ALL SELECT 'duplicate_product_keys', count(*) FROM {{duplicate_product_keys}}
UNION ALL SELECT 'invalid_time_rows', count(*) FROM {{invalid_time_rows}}
UNION ALL SELECT 'good_exceeds_total_rows', count(*) FROM {{good_exceeds_total_rows}}
UNION ALL SELECT 'negative_output_rows', count(*) FROM {{negative_output_rows}}
UNION ALL SELECT 'orphan_machines', count(*) FROM {{orphan_machines}}
UNION ALL SELECT 'orphan_products', count(*) FROM {{orphan_products}}
UNION ALL SELECT 'padding_status', count(*) FROM {{padding_status}}
UNION ALL SELECT 'casing_variants', count(*) FROM {{casing_variants}}
UNION ALL SELECT 'primary_key_candidates', count(*) FROM {{primary_key_candidates}}
UNION ALL SELECT 'schema_report', count(*) FROM {{schema_report}}
UNION ALL SELECT 'quality_scorecard', count(*) FROM {{quality_scorecard}}

SELECT DISTINCT sheet, CASE sheet WHEN 'fact' THEN 'fact_oee' ELSE 'dim_' || replace(sheet, '_', '') END AS table_name,
                replace(unnest(fields), ' ', '_') AS header, generate_subscripts(fields, 1) AS ordinal
FROM {{export_fields}}
WHERE line_no = 1

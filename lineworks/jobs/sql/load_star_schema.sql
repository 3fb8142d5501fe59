SELECT table_name, if(row_count IS NULL, 'SKIPPED', 'LOADED') AS status, row_count, column_count,
       if(row_count IS NULL, NULL, coalesce(null_cells, 0)) AS null_cells
FROM (VALUES ('fact', 'fact_oee'), ('machine', 'dim_machine'), ('product', 'dim_product'),
             ('target_speeds', 'dim_targetspeeds')) manifest(sheet, table_name)
LEFT JOIN (
    SELECT sheet, count(*) FILTER (line_no > 1) AS row_count, max(len(fields))::INTEGER AS column_count
    FROM {{export_fields}}
    GROUP BY 1
) USING (sheet)
LEFT JOIN (SELECT sheet, count(*) AS null_cells FROM {{export_cells}} WHERE loads_as_null GROUP BY 1) USING (sheet)

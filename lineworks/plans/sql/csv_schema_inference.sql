SELECT sheet, header AS column_name, ordinal::INTEGER AS ordinal,
       CASE WHEN count(as_text) = 0 THEN 'double'
            WHEN count(as_integer) = count(as_text) THEN 'bigint'
            WHEN count(as_decimal) = count(as_text) THEN 'double'
            ELSE 'string' END AS data_type,
       count(line_no) - count(as_text) AS missing_count, count(as_text) - count(as_decimal) AS text_count
FROM {{export_headers}} LEFT JOIN {{export_cells}} USING (sheet, ordinal)
GROUP BY sheet, header, ordinal

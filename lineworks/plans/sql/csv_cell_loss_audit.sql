SELECT file_name, line_no, column_name, as_text AS raw_value
FROM {{export_cells}}
WHERE sheet = 'fact' AND loads_as_null AND as_text IS NOT NULL

SELECT table_name, status, row_count FROM {{load_star_schema}}

SELECT max(as_text) FILTER (ordinal = 1) AS machine, max(as_text) FILTER (ordinal = 2) AS product,
       max(as_integer) FILTER (ordinal = 3) AS target_biscuits_per_hour
FROM {{export_cells}}
WHERE sheet = 'target_speeds'
GROUP BY file_name, line_no

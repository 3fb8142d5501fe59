SELECT file_name, max(as_text) FILTER (ordinal = 1) AS machine,
       max(as_time) FILTER (ordinal = 2) AS startdatetime, max(as_time) FILTER (ordinal = 3) AS enddatetime,
       max(as_decimal) FILTER (ordinal = 4) AS duration, max(as_integer) FILTER (ordinal = 5) AS totalbiscuitsmade,
       max(as_integer) FILTER (ordinal = 6) AS goodmadebiscuits, max(as_text) FILTER (ordinal = 7) AS oee_category,
       max(as_text) FILTER (ordinal = 8) AS product
FROM {{export_cells}}
WHERE sheet = 'fact'
GROUP BY file_name, line_no

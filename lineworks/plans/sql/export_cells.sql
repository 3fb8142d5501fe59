-- Every cell under an exported header, absent ones included, and what it reads as for each type.
SELECT file_name, line_no, sheet, table_name, ordinal, lower(header) AS column_name,
       if(fields[ordinal] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                              '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
          NULL, fields[ordinal]) AS as_text,
       if(regexp_full_match(as_text, ' *[+-]?\d+ *'), TRY_CAST(as_text AS BIGINT), NULL) AS as_integer,
       if(regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(as_text AS DOUBLE)),
          TRY_CAST(as_text AS DOUBLE), NULL) AS as_decimal,
       if(regexp_full_match(as_text, '\d\d?/\d\d?/\d\d +([01]?\d|2[0-3]):\d\d?'),
          try_strptime(regexp_replace(as_text, ' +', ' '), '%m/%d/%y %H:%M'), NULL) AS as_time,
       CASE WHEN column_name LIKE '%datetime' THEN as_time IS NULL
            WHEN column_name = 'duration' THEN as_decimal IS NULL
            WHEN column_name LIKE '%cuits%' THEN as_integer IS NULL
            ELSE as_text IS NULL END AS loads_as_null
FROM {{export_fields}} JOIN {{export_headers}} USING (sheet)
WHERE line_no > 1

-- Every non-blank exported line with the list of its unquoted fields.
SELECT file_name, line_no, sheet,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM csv_lines
WHERE trim(line_text, ' ') <> ''

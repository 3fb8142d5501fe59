SELECT file_name, count(*) AS row_count, count(*) - count(enddatetime - startdatetime) AS untimed_rows,
       min(startdatetime) AS first_start, max(enddatetime) AS last_end,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output
FROM {{fact_csv_parse}}
GROUP BY 1

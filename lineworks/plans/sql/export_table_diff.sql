WITH exported AS (SELECT * EXCLUDE (file_name) FROM {{fact_csv_parse}}),
fates AS (
    SELECT 'kept' AS fate, * FROM (FROM fact_oee INTERSECT ALL FROM exported)
    UNION ALL SELECT 'added', * FROM (FROM exported EXCEPT ALL FROM fact_oee)
    UNION ALL SELECT 'lost', * FROM (FROM fact_oee EXCEPT ALL FROM exported)
)
SELECT startdatetime::DATE AS start_date, count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'added') AS added_rows, count(*) FILTER (fate = 'lost') AS lost_rows
FROM fates
GROUP BY 1

SELECT startdatetime::DATE AS start_date, count(*) AS row_count, coalesce(sum(duration), 0) AS total_minutes,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output
FROM (
    FROM fact_oee WHERE (startdatetime::DATE BETWEEN '2024-03-28' AND '2024-04-04') IS NOT TRUE
    UNION ALL BY NAME
    FROM {{fact_csv_parse}} WHERE startdatetime::DATE BETWEEN '2024-03-28' AND '2024-04-04'
)
GROUP BY 1

WITH records AS (
    SELECT *, coalesce(listed_type, 'Unknown') AS machine_type, date_trunc('week', start_date)::DATE AS week_start
    FROM {{classified_records}} LEFT JOIN {{machine_types}} USING (machine)
)
SELECT CASE grouping(machine_type, machine, week_start)
           WHEN 7 THEN 'plant' WHEN 3 THEN 'type' WHEN 1 THEN 'machine' ELSE 'week' END AS grain,
       machine_type, machine, week_start, count(*) AS record_count,
       coalesce(sum(duration) FILTER (planned), 0) AS planned_min,
       coalesce(sum(duration) FILTER (down), 0) AS downtime_min,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output
FROM records
GROUP BY ROLLUP (machine_type, machine, week_start)

WITH merged AS {{fact_merge_changes}},
touched AS (
    SELECT DISTINCT trim(machine, ' ') AS machine, startdatetime::DATE AS start_date, true AS changed
    FROM {{winning_changes}}
)
SELECT machine, start_date, count(*) AS record_count, coalesce(sum(duration) FILTER (planned), 0) AS planned_min,
       coalesce(sum(duration) FILTER (down), 0) AS downtime_min,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output, count(changed) > 0 AS refreshed
FROM (WITH fact_oee AS (FROM merged) FROM {{classified_records}}) LEFT JOIN touched USING (machine, start_date)
GROUP BY 1, 2

WITH minutes AS (
    SELECT moment, count(DISTINCT machine) AS machines
    FROM (
        SELECT machine, unnest(range(startdatetime, enddatetime, INTERVAL 1 MINUTE)) AS moment
        FROM {{timed_records}}
        WHERE maintenance
    )
    GROUP BY 1
)
SELECT moment::DATE AS calendar_date, max(machines) AS peak_machines,
       first(moment ORDER BY machines DESC, moment) AS peak_at, sum(machines)::DOUBLE AS machine_minutes
FROM minutes
GROUP BY 1

WITH windows AS (
    SELECT machine, time_bucket(INTERVAL 6 HOUR, startdatetime) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           (machine_product_key IS NOT NULL AND oee_category IS NOT NULL AND startdatetime <= enddatetime
            AND duration > 0 AND goodmadebiscuits BETWEEN 0 AND totalbiscuitsmade) IS NOT TRUE AS bad
    FROM {{clean_fact}}
    WHERE startdatetime IS NOT NULL
)
SELECT machine, window_start, count(*) AS record_count, count(*) FILTER (bad) AS bad_count
FROM windows
GROUP BY 1, 2
HAVING bad_count >= 3

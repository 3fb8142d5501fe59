WITH sums AS (
    SELECT machine, start_date,
           coalesce(sum(duration) FILTER (planned), 0) AS planned_min,
           coalesce(sum(duration) FILTER (running), 0) AS run_min,
           sum(totalbiscuitsmade) FILTER (running AND duration IS NOT NULL AND rate > 0) AS made,
           sum(duration * rate) FILTER (running AND totalbiscuitsmade IS NOT NULL AND rate > 0) / 60 AS expected,
           sum(goodmadebiscuits) FILTER (running AND totalbiscuitsmade IS NOT NULL) AS good,
           sum(totalbiscuitsmade) FILTER (running AND goodmadebiscuits IS NOT NULL) AS total
    FROM {{classified_records}} LEFT JOIN {{highest_rates}} USING (machine, product)
    WHERE machine IS NOT NULL AND start_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT machine, start_date, planned_min, run_min,
       if(planned_min > 0, run_min / planned_min, NULL) AS availability,
       if(expected > 0, made / expected, NULL) AS speed_ratio,
       if(total > 0, good / total, NULL) AS quality,
       availability * speed_ratio * quality AS oee
FROM sums

WITH days AS (
    SELECT machine, start_date, coalesce(sum(totalbiscuitsmade), 0) AS made,
           coalesce(sum(duration * rate) FILTER (planned), 0) AS rated_minutes
    FROM {{classified_records}} LEFT JOIN {{highest_rates}} USING (machine, product)
    WHERE machine IS NOT NULL AND start_date IS NOT NULL
    GROUP BY 1, 2
),
periods AS (
    SELECT d.machine, d.start_date, (d.start_date - e.start_date) // 7 AS weeks_ago,
           sum(e.made) AS output, sum(e.rated_minutes) / 60 AS expected,
           if(expected > 0, output / expected, 0) AS performance
    FROM days d JOIN days e ON e.machine = d.machine AND d.start_date - e.start_date BETWEEN 0 AND 13
    GROUP BY 1, 2, 3
)
SELECT machine, start_date, (max(output) FILTER (weeks_ago = 0))::BIGINT AS output_7d,
       max(expected) FILTER (weeks_ago = 0) AS expected_7d, max(performance) FILTER (weeks_ago = 0) AS performance_7d,
       max(performance) FILTER (weeks_ago = 1) AS previous_performance
FROM periods
GROUP BY 1, 2

WITH days AS (
    SELECT product, start_date, 1 - sum(goodmadebiscuits) / sum(totalbiscuitsmade) AS reject_rate,
           abs(reject_rate - lag(reject_rate) OVER (PARTITION BY product ORDER BY start_date)) AS moving_range
    FROM {{classified_records}}
    WHERE product IS NOT NULL AND start_date IS NOT NULL
      AND totalbiscuitsmade > 0 AND goodmadebiscuits BETWEEN 0 AND totalbiscuitsmade
    GROUP BY 1, 2
)
SELECT product, start_date, reject_rate, avg(reject_rate) OVER (PARTITION BY product) AS centre_rate,
       centre_rate + 2.66 * avg(moving_range) OVER (PARTITION BY product) AS upper_limit,
       coalesce(reject_rate > upper_limit, false) AS out_of_control
FROM days

SELECT *, rank() OVER worst_first AS downtime_rank, downtime_min / sum(downtime_min) OVER () AS downtime_share,
       sum(downtime_min) OVER worst_first / sum(downtime_min) OVER () AS cumulative_share
FROM (
    SELECT machine, product, sum(duration) AS downtime_min
    FROM {{classified_records}}
    WHERE down AND duration > 0
    GROUP BY 1, 2
)
WINDOW worst_first AS (ORDER BY downtime_min DESC)

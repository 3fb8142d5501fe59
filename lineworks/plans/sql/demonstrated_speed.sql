WITH cumulated AS (
    SELECT *, sum(duration) OVER (PARTITION BY machine, product ORDER BY speed) AS at_or_below,
           sum(duration) OVER (PARTITION BY machine, product) AS whole
    FROM {{record_speeds}}
    WHERE totalbiscuitsmade > 0
)
SELECT machine, product, sum(duration) AS run_min, min(speed) FILTER (2 * at_or_below >= whole) AS speed_p50,
       min(speed) FILTER (10 * at_or_below >= 9 * whole) AS speed_p90, max(rate) FILTER (rate > 0) AS target_per_hour,
       speed_p90 / target_per_hour AS attainment
FROM cumulated LEFT JOIN {{highest_rates}} USING (machine, product)
GROUP BY machine, product

WITH records AS (
    SELECT *, coalesce(running AND rate > 0 AND totalbiscuitsmade + goodmadebiscuits IS NOT NULL, false) AS rated
    FROM {{classified_records}} LEFT JOIN {{highest_rates}} USING (machine, product)
    WHERE duration > 0
)
SELECT machine, sum(duration) AS logged_min, sum(if(planned, 0, duration)) AS unplanned_min,
       sum(if(cleaning, duration, 0)) AS cc_min, sum(if(maintenance, duration, 0)) AS pm_min,
       sum(if(running AND NOT rated, duration, 0)) AS unrated_min,
       sum(if(rated, duration - 60 * totalbiscuitsmade / rate, 0)) AS speed_loss_min,
       sum(if(rated, 60 * (totalbiscuitsmade - goodmadebiscuits) / rate, 0)) AS quality_loss_min,
       sum(if(rated, 60 * goodmadebiscuits / rate, 0)) AS productive_min
FROM records
GROUP BY machine

SELECT machine, sum(if(planned, duration, 0)) AS planned_min, sum(if(down, duration, 0)) AS downtime_min,
       sum(totalbiscuitsmade)::BIGINT AS total_output, sum(goodmadebiscuits)::BIGINT AS good_output,
       sum(if(planned, duration * coalesce(target_biscuits_per_hour, 0), 0)) / 60 AS expected_output,
       if(expected_output > 0, total_output / expected_output, 0) AS performance
FROM {{classified_records}} LEFT JOIN {{clean_target_speeds}} USING (machine, product)
GROUP BY machine
ORDER BY performance DESC NULLS LAST

SELECT sum(if(planned, duration, 0)) AS planned_min, sum(if(down, duration, 0)) AS downtime_min,
       planned_min - downtime_min AS run_min,
       sum(totalbiscuitsmade)::BIGINT AS total_output, sum(goodmadebiscuits)::BIGINT AS good_output
FROM {{classified_records}}

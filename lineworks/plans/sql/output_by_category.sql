SELECT oee_category, count(*) AS record_count, sum(duration) AS total_minutes,
       sum(totalbiscuitsmade)::BIGINT AS total_output, sum(goodmadebiscuits)::BIGINT AS good_output
FROM fact_oee
GROUP BY 1

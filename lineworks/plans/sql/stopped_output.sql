SELECT machine, count(*) FILTER (booked) AS record_count,
       (sum(totalbiscuitsmade) FILTER (booked))::BIGINT AS stopped_output,
       sum(totalbiscuitsmade)::BIGINT AS total_output,
       if(total_output > 0, stopped_output / total_output, NULL) AS stopped_share
FROM (
    SELECT *, (down OR oee_category = 'NO (No Order)') AND totalbiscuitsmade > 0 AS booked FROM {{classified_records}}
)
GROUP BY machine
HAVING record_count > 0

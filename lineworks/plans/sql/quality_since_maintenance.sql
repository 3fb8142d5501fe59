WITH records AS {{classified_records}},
output AS (
    FROM records
    WHERE running AND machine IS NOT NULL AND startdatetime IS NOT NULL
      AND totalbiscuitsmade > 0 AND goodmadebiscuits BETWEEN 0 AND totalbiscuitsmade
),
maintained AS (SELECT DISTINCT machine, enddatetime FROM records WHERE maintenance AND enddatetime IS NOT NULL)
SELECT coalesce(listed_type, 'Unknown') AS machine_type,
       date_diff('second', m.enddatetime, o.startdatetime) // 86400 AS days_since, count(*) AS record_count,
       sum(totalbiscuitsmade)::BIGINT AS total_output, 1 - sum(goodmadebiscuits) / total_output AS reject_rate
FROM output o
ASOF LEFT JOIN maintained m ON o.machine = m.machine AND o.startdatetime >= m.enddatetime
LEFT JOIN {{machine_types}} t ON o.machine = t.machine
GROUP BY 1, 2

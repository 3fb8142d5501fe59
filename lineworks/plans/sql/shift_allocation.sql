WITH pieces AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 8 HOUR, startdatetime, TIMESTAMP '1960-01-01 06:00:00'),
                           enddatetime, INTERVAL 8 HOUR)) AS shift_start
    FROM {{timed_records}}
),
shares AS (
    SELECT *, date_diff('second', greatest(startdatetime, shift_start),
                        least(enddatetime, shift_start + INTERVAL 8 HOUR)) / 60 AS minutes,
           60 * minutes / date_diff('second', startdatetime, enddatetime) AS part
    FROM pieces
)
SELECT machine, shift_start, sum(minutes) AS logged_min, sum(if(planned, minutes, 0)) AS planned_min,
       sum(if(down, minutes, 0)) AS downtime_min, coalesce(sum(totalbiscuitsmade * part), 0) AS total_output,
       coalesce(sum(goodmadebiscuits * part), 0) AS good_output
FROM shares
GROUP BY 1, 2

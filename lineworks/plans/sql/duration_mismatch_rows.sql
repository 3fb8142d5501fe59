SELECT *, date_diff('second', startdatetime, enddatetime) / 60 AS clock_minutes,
       duration - clock_minutes AS excess_minutes
FROM fact_oee
WHERE abs(excess_minutes) > 1

SELECT change_id, f.machine, f.startdatetime, f.enddatetime, c.totalbiscuitsmade - f.totalbiscuitsmade AS total_delta,
       c.goodmadebiscuits - f.goodmadebiscuits AS good_delta
FROM (SELECT DISTINCT * FROM fact_changes WHERE change_kind <> 'delete') c
JOIN {{clean_fact}} f
    ON f.machine = trim(c.machine, ' ') AND f.startdatetime = c.startdatetime AND f.enddatetime = c.enddatetime
WHERE received_at BETWEEN f.enddatetime AND f.enddatetime + INTERVAL 7 DAY

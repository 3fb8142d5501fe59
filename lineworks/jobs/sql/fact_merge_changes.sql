WITH winners AS {{winning_changes}}
SELECT f.*
FROM fact_oee f
ANTI JOIN winners w
    ON trim(f.machine, ' ') = trim(w.machine, ' ')
    AND f.startdatetime = w.startdatetime AND f.enddatetime = w.enddatetime
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, change_kind, change_count) FROM winners WHERE change_kind <> 'delete'

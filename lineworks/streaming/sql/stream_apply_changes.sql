SELECT trim(machine, ' ') AS machine, startdatetime, enddatetime, duration, totalbiscuitsmade, goodmadebiscuits,
       oee_category, trim(product, ' ') AS product, change_id, change_count
FROM {{winning_changes}}
WHERE change_kind <> 'delete'

SELECT *, count(DISTINCT change_id) OVER same_key AS change_count
FROM fact_changes
WHERE machine IS NOT NULL AND startdatetime IS NOT NULL AND enddatetime IS NOT NULL
WINDOW same_key AS (PARTITION BY trim(machine, ' '), startdatetime, enddatetime)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, change_id DESC) = 1

WITH changes AS (
    SELECT *, lead(received_at) OVER (
        PARTITION BY trim(machine, ' '), startdatetime, enddatetime ORDER BY received_at, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM fact_changes)
    WHERE machine IS NOT NULL AND startdatetime IS NOT NULL AND enddatetime IS NOT NULL
)
SELECT f.*, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from, (
    SELECT min(received_at) FROM changes c
    WHERE trim(c.machine, ' ') = trim(f.machine, ' ')
        AND c.startdatetime = f.startdatetime AND c.enddatetime = f.enddatetime) AS valid_to
FROM fact_oee f
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, change_kind), received_at AS valid_from FROM changes WHERE change_kind <> 'delete'

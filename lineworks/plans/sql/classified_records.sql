-- The log with trimmed names and what each record's state means.
SELECT * REPLACE (trim(machine, ' ') AS machine, trim(product, ' ') AS product),
       CAST(startdatetime AS DATE) AS start_date,
       coalesce(oee_category NOT IN ('NO (No Order)', '0'), false) AS planned,
       coalesce(oee_category = 'CC (Changeover Cleaning)', false) AS cleaning,
       coalesce(oee_category = 'PM (Maintenance)', false) AS maintenance,
       cleaning OR maintenance AS down,
       planned AND NOT down AS running
FROM fact_oee

SELECT machine_name, count(*) AS occurrences FROM dim_machine GROUP BY ALL HAVING occurrences > 1

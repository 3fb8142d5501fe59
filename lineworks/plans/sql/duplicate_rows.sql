SELECT *, count(*) AS occurrences FROM fact_oee GROUP BY ALL HAVING occurrences > 1

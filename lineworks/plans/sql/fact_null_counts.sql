SELECT count(*) - count(COLUMNS('(.*)')) AS "null_\1" FROM fact_oee

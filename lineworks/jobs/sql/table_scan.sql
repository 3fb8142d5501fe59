SELECT * FROM fact_oee

SELECT * FROM fact_oee WHERE enddatetime < startdatetime OR duration < 0

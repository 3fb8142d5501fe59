SELECT * FROM fact_oee WHERE goodmadebiscuits > totalbiscuitsmade

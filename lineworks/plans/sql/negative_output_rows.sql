SELECT * FROM fact_oee WHERE least(totalbiscuitsmade, goodmadebiscuits) < 0

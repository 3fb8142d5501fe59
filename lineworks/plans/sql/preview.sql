SELECT * FROM fact_oee
ORDER BY startdatetime DESC, machine DESC, enddatetime DESC, duration DESC, totalbiscuitsmade DESC,
         goodmadebiscuits DESC, oee_category DESC, product DESC
LIMIT 3

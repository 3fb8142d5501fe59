SELECT count(*) FILTER (enddatetime < startdatetime) AS end_before_start,
       count(*) FILTER (goodmadebiscuits > totalbiscuitsmade) AS good_exceeds_total,
       count(*) FILTER (duration <= 0) AS non_positive_duration,
       count(*) FILTER (least(totalbiscuitsmade, goodmadebiscuits) < 0) AS negative_output
FROM fact_oee

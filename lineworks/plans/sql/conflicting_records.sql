SELECT machine, startdatetime, enddatetime, count(*) AS record_count,
       concat_ws(',', if(count(DISTINCT [duration]) > 1, 'duration', NULL),
                 if(count(DISTINCT [totalbiscuitsmade]) > 1, 'totalbiscuitsmade', NULL),
                 if(count(DISTINCT [goodmadebiscuits]) > 1, 'goodmadebiscuits', NULL),
                 if(count(DISTINCT [oee_category]) > 1, 'oee_category', NULL),
                 if(count(DISTINCT [product]) > 1, 'product', NULL)) AS differing_columns,
       max(totalbiscuitsmade) - min(totalbiscuitsmade) AS output_spread
FROM {{clean_fact}}
WHERE machine IS NOT NULL AND startdatetime IS NOT NULL AND enddatetime IS NOT NULL
GROUP BY 1, 2, 3
HAVING differing_columns <> ''

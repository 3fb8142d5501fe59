SELECT *, 60 * totalbiscuitsmade / duration AS speed
FROM {{classified_records}}
WHERE running AND duration > 0 AND machine IS NOT NULL AND product IS NOT NULL AND totalbiscuitsmade IS NOT NULL

WITH mentions AS (
    SELECT machine, product, true AS logged, if(planned, duration, 0) AS minutes FROM {{classified_records}}
    UNION ALL BY NAME
    SELECT machine, product, false AS logged, target_biscuits_per_hour AS rate FROM {{clean_target_speeds}}
)
SELECT machine, product, count(*) FILTER (logged) AS record_count, coalesce(sum(minutes), 0) AS planned_min,
       count(*) FILTER (NOT logged) AS target_rows, min(rate) AS min_rate, max(rate) AS max_rate,
       CASE WHEN target_rows = 0 THEN 'missing'
            WHEN (max_rate > 0) IS NOT TRUE THEN 'unusable'
            WHEN min_rate <> max_rate THEN 'conflicting'
            WHEN target_rows > 1 THEN 'repeated'
            WHEN record_count = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM mentions
WHERE machine IS NOT NULL AND product IS NOT NULL
GROUP BY machine, product

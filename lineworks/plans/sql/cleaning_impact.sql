WITH records AS {{classified_records}},
valid AS (
    FROM records
    WHERE (enddatetime < startdatetime OR duration <= 0 OR goodmadebiscuits > totalbiscuitsmade
           OR totalbiscuitsmade < 0 OR goodmadebiscuits < 0) IS NOT TRUE
),
kept AS (
    SELECT 'none' AS variant, * FROM records
    UNION ALL SELECT DISTINCT 'drop_duplicates', * FROM records
    UNION ALL SELECT 'drop_invalid', * FROM valid
    UNION ALL SELECT DISTINCT 'drop_both', * FROM valid
)
SELECT variant AS cleaning, count(planned) AS row_count,
       coalesce(sum(duration) FILTER (planned), 0) AS planned_min,
       coalesce(sum(duration) FILTER (down), 0) AS downtime_min,
       planned_min - downtime_min AS run_min,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output
FROM (VALUES ('none'), ('drop_duplicates'), ('drop_invalid'), ('drop_both')) variants(variant)
LEFT JOIN kept USING (variant)
GROUP BY variant

SELECT oee_category, suggestion, count(*) AS record_count, sum(duration) AS misplaced_min
FROM (
    SELECT *, unnest(['CC (Changeover Cleaning)', 'PM (Maintenance)', 'NO (No Order)', '0']) AS suggestion
    FROM {{classified_records}}
    WHERE running
)
-- DuckDB counts edits in bytes, so every wider character is first made one byte.
WHERE levenshtein(regexp_replace(lower(trim(oee_category, ' ')), '[^[:ascii:]]', '?', 'g'), lower(suggestion))
      <= if(suggestion = '0', 0, 2)
GROUP BY 1, 2

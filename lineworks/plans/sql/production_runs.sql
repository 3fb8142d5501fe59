WITH flagged AS (
    SELECT *,
           product IS DISTINCT FROM lag(product) OVER (PARTITION BY machine ORDER BY startdatetime, product) AS switch
    FROM {{classified_records}}
    WHERE machine IS NOT NULL AND product IS NOT NULL AND startdatetime IS NOT NULL
),
numbered AS (
    SELECT *, (sum(switch::INTEGER) OVER (PARTITION BY machine ORDER BY startdatetime, product))::BIGINT AS run_no
    FROM flagged
)
SELECT machine, run_no, product, min(startdatetime) AS run_start, max(enddatetime) AS run_end,
       count(*) AS record_count, coalesce(sum(duration) FILTER (cleaning), 0) AS cc_minutes,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output
FROM numbered
GROUP BY 1, 2, 3

SELECT date_trunc('hour', enddatetime) AS hour_start, product, count(*) AS record_count,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output,
       coalesce(sum(goodmadebiscuits), 0)::BIGINT AS good_output,
       100 * good_output / nullif(total_output, 0) AS quality_pct
FROM {{clean_fact}}
WHERE enddatetime IS NOT NULL
GROUP BY 1, 2

SELECT product, sum(totalbiscuitsmade)::BIGINT AS total_output, sum(goodmadebiscuits)::BIGINT AS good_output,
       total_output - good_output AS reject_output,
       round((100 * good_output / nullif(total_output, 0))::DECIMAL(28, 10), 2)::DOUBLE AS quality_pct
FROM {{clean_fact}}
GROUP BY product
ORDER BY quality_pct NULLS FIRST

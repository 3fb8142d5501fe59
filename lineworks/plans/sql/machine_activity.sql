-- Rounding goes through a decimal, so that 1.005 counts as a half.
SELECT machine, count(*) AS record_count,
       round(sum(duration)::DECIMAL(28, 8), 2)::DOUBLE AS total_minutes,
       round((sum(duration) / 60)::DECIMAL(28, 8), 2)::DOUBLE AS total_hours
FROM {{clean_fact}}
GROUP BY machine
ORDER BY total_hours DESC NULLS LAST

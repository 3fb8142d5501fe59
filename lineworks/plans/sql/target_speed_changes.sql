WITH loaded AS (SELECT machine, product, rate AS old_rate FROM {{highest_rates}} WHERE rate > 0),
exported AS (
    WITH dim_targetspeeds AS {{exported_targets}}
    SELECT machine, product, rate AS new_rate FROM {{highest_rates}} WHERE rate > 0
),
made AS (SELECT machine, product, sum(duration) AS minutes FROM {{classified_records}} WHERE planned GROUP BY 1, 2)
SELECT machine, product, old_rate, new_rate,
       CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(minutes, 0) AS planned_min,
       planned_min * (coalesce(new_rate, 0) - coalesce(old_rate, 0)) / 60 + 0.0 AS expected_output_change
FROM loaded FULL JOIN exported USING (machine, product) LEFT JOIN made USING (machine, product)
WHERE machine IS NOT NULL AND product IS NOT NULL AND old_rate IS DISTINCT FROM new_rate

WITH reports AS (
    SELECT 'plant' AS report, planned_min, downtime_min, total_output, good_output FROM {{oee_totals}}
    UNION ALL SELECT 'machine', planned_min, downtime_min, total_output, good_output FROM {{machine_performance}}
),
figures AS (
    SELECT report, unnest(['planned_min', 'downtime_min', 'run_min', 'total_output', 'good_output']) AS measure,
           unnest([planned_min, downtime_min, coalesce(planned_min, 0) - coalesce(downtime_min, 0), total_output,
                   good_output]) AS amount
    FROM reports
)
SELECT measure, coalesce(sum(amount) FILTER (report = 'plant'), 0) AS plant_value, plant_value AS state_value,
       coalesce(sum(amount) FILTER (report = 'machine'), 0) AS machine_value,
       abs(machine_value - plant_value) <= 1e-9 * greatest(abs(plant_value), 1) AS agrees
FROM figures
GROUP BY 1

WITH ours AS (
    SELECT CASE report_name WHEN 'output_by_category' THEN 'state' WHEN 'machine_performance' THEN 'machine'
                ELSE 'plant' END AS scope, subject, measure, figure
    FROM {{measure_cells}}
), theirs AS (
    SELECT * REPLACE (if(scope = 'machine', trim(subject, ' '), subject) AS subject) FROM dashboard_figures
)
SELECT figure_id, coalesce(o.scope, t.scope) AS scope, coalesce(o.subject, t.subject) AS subject,
       coalesce(o.measure, t.measure) AS measure, shown_value, figure AS recomputed_value,
       CASE WHEN figure_id IS NULL THEN 'NOT_SHOWN'
            WHEN o.scope IS NULL THEN 'NOT_COMPUTED'
            WHEN shown_value IS NULL AND figure IS NULL THEN 'MATCH'
            WHEN abs(shown_value - figure) <= 0.5 * pow(10, -coalesce(decimals, 0)) + 1e-12 * abs(figure) THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM ours o
FULL JOIN theirs t ON o.scope = t.scope AND o.subject IS NOT DISTINCT FROM t.subject AND o.measure = t.measure

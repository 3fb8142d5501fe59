-- Every numeric cell of the four measure reports, null ones included.
SELECT 'oee_totals' AS report_name, NULL::VARCHAR AS subject, measure, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM {{oee_totals}}) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'downtime_breakdown', NULL, measure, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM {{downtime_breakdown}}) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'output_by_category', oee_category, measure, figure
FROM (SELECT oee_category, COLUMNS(* EXCLUDE oee_category)::DOUBLE FROM {{output_by_category}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE oee_category)))
UNION ALL
SELECT 'machine_performance', machine, measure, figure
FROM (SELECT machine, COLUMNS(* EXCLUDE machine)::DOUBLE FROM {{machine_performance}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE machine)))

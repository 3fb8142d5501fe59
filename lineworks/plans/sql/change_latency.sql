SELECT change_kind, (received_at::DATE - startdatetime::DATE)::INTEGER AS days_late, count(*) AS change_count,
       sum(count(*)) OVER (PARTITION BY change_kind ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY change_kind)
           AS cumulative_share
FROM (SELECT DISTINCT * FROM fact_changes)
WHERE machine IS NOT NULL AND startdatetime IS NOT NULL AND enddatetime IS NOT NULL
GROUP BY 1, 2

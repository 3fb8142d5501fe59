SELECT trim(machine, ' ') AS machine, trim(product, ' ') AS product, max(target_biscuits_per_hour) AS rate
FROM dim_targetspeeds
GROUP BY 1, 2

WITH pairs AS (
    SELECT trim(machine, ' ') AS machine, trim(product, ' ') AS product, count(*) AS record_count,
           coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output
    FROM fact_oee GROUP BY 1, 2
)
SELECT machine, product,
       coalesce((SELECT min(machine_type) FROM dim_machine WHERE trim(machine_name, ' ') = machine), 'Unknown')
           AS machine_type,
       EXISTS (FROM dim_machine WHERE trim(machine_name, ' ') = machine) AS machine_listed,
       EXISTS (FROM dim_product WHERE trim(product_name, ' ') = product) AS product_listed,
       (SELECT max(bsicuits_per_pallet) FROM dim_product
        WHERE trim(product_name, ' ') = product
            AND bsicuits_per_pallet > 0 AND biscuits_per_case > 0 AND biscuits_per_pack > 0) AS units_per_pallet,
       (SELECT max(target_biscuits_per_hour) FROM dim_targetspeeds t
        WHERE trim(t.machine, ' ') = pairs.machine AND trim(t.product, ' ') = pairs.product
            AND target_biscuits_per_hour > 0) AS target_per_hour,
       record_count, total_output
FROM pairs

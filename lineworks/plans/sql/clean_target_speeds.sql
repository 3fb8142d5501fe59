SELECT trim(machine, ' ') AS machine, trim(product, ' ') AS product, target_biscuits_per_hour,
       trim(machine, ' ') || '|' || trim(product, ' ') AS machine_product_key
FROM dim_targetspeeds

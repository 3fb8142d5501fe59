SELECT * REPLACE (trim(machine, ' ') AS machine, trim(product, ' ') AS product),
       trim(machine, ' ') || '|' || trim(product, ' ') AS machine_product_key
FROM fact_oee

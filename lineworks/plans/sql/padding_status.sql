SELECT DISTINCT machine, if(machine <> trim(machine, ' '), 'PADDED', 'NORMAL') AS machine_status,
                product, if(product <> trim(product, ' '), 'PADDED', 'NORMAL') AS product_status
FROM fact_oee
WHERE 'PADDED' IN (machine_status, product_status)

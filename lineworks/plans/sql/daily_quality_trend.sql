SELECT startdatetime::DATE AS start_date, count(*) AS row_count,
       count(*) FILTER (machine || startdatetime || enddatetime || duration || totalbiscuitsmade || goodmadebiscuits
                        || oee_category || product IS NULL) AS null_rows,
       count(*) - count(DISTINCT f) AS surplus_rows,
       count(*) FILTER (duration <= 0) AS invalid_duration,
       count(*) FILTER (goodmadebiscuits > totalbiscuitsmade) AS good_exceeds_total,
       count(*) FILTER (machine <> trim(machine, ' '))
           + count(*) FILTER (product <> trim(product, ' ')) AS padded_cells,
       count(*) - count(machine_name) AS unknown_machine,
       count(*) - count(product_name) AS unknown_product
FROM fact_oee f
LEFT JOIN (SELECT DISTINCT machine_name FROM dim_machine) ON machine = machine_name
LEFT JOIN (SELECT DISTINCT product_name FROM dim_product) ON product = product_name
GROUP BY 1

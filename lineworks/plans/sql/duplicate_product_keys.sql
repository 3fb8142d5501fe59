SELECT product_name, count(*) AS occurrences FROM dim_product GROUP BY ALL HAVING occurrences > 1

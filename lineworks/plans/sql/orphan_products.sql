SELECT DISTINCT product FROM {{clean_fact}} ANTI JOIN dim_product ON product = trim(product_name, ' ')

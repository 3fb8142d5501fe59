SELECT DISTINCT * EXCLUDE (machine_product_key) FROM {{clean_fact}}

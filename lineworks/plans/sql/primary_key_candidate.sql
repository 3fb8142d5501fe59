SELECT count(*) AS duplicate_keys, count(*) = 0 AS is_candidate FROM {{duplicate_product_keys}}

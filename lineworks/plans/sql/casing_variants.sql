SELECT lower(trim(product_name, ' ')) AS normalized_name, count(DISTINCT product_name) AS variant_count,
       string_agg(product_name, ', ' ORDER BY product_name) AS variants
FROM dim_product
GROUP BY 1
HAVING variant_count > 1

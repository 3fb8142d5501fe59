WITH sizes AS (
    SELECT trim(product_name, ' ') AS product, bsicuits_per_pallet AS per_pallet, biscuits_per_case AS per_case,
           biscuits_per_pack AS per_pack
    FROM dim_product
    WHERE per_pallet > 0 AND per_case > 0 AND per_pack > 0
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY per_pallet DESC, per_case DESC, per_pack DESC) = 1
)
SELECT product, start_date, good_output, good_output // per_pallet AS pallets,
       good_output % per_pallet // per_case AS cases, good_output % per_pallet % per_case // per_pack AS packs,
       good_output % per_pallet % per_case % per_pack AS loose_units
FROM {{daily_good_output}} LEFT JOIN sizes USING (product)

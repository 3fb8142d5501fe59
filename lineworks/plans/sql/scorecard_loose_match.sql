WITH exact AS {{quality_scorecard}},
loose_fact AS (
    SELECT * REPLACE (lower(rtrim(machine, ' ')) AS machine, lower(rtrim(product, ' ')) AS product,
                      lower(rtrim(oee_category, ' ')) AS oee_category)
    FROM fact_oee
),
loose_machines AS (SELECT lower(rtrim(machine_name, ' ')) AS machine_name FROM dim_machine),
loose_products AS (SELECT lower(rtrim(product_name, ' ')) AS product_name FROM dim_product),
loose AS (
    WITH fact_oee AS (FROM loose_fact), dim_machine AS (FROM loose_machines), dim_product AS (FROM loose_products)
    FROM {{quality_scorecard}}
)
SELECT check_name, exact.error_count AS exact_count, loose.error_count AS loose_count, loose.status
FROM exact JOIN loose USING (check_name)
WHERE check_name = 'Fact_OEE - Duplicate Rows' OR check_name LIKE 'Referential%'

WITH assessed AS (
    SELECT machine, totalbiscuitsmade,
           CASE WHEN machine || startdatetime || enddatetime || duration || totalbiscuitsmade || goodmadebiscuits
                     || oee_category || product IS NULL THEN 'missing_value'
                WHEN enddatetime < startdatetime THEN 'end_before_start'
                WHEN duration <= 0 THEN 'non_positive_duration'
                WHEN least(totalbiscuitsmade, goodmadebiscuits) < 0 THEN 'negative_output'
                WHEN goodmadebiscuits > totalbiscuitsmade THEN 'good_exceeds_total'
                WHEN NOT EXISTS (FROM dim_machine WHERE trim(machine_name, ' ') = machine) THEN 'unknown_machine'
                WHEN NOT EXISTS (FROM dim_product WHERE trim(product_name, ' ') = product) THEN 'unknown_product'
                WHEN row_number() OVER (PARTITION BY cleaned) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS verdict
    FROM {{clean_fact}} cleaned
)
SELECT machine, verdict, count(*) AS row_count, coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output
FROM assessed
GROUP BY 1, 2

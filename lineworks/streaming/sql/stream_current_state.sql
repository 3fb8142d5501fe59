SELECT machine, startdatetime, enddatetime, oee_category, product,
       max(enddatetime) FILTER (maintenance) OVER (PARTITION BY machine) AS last_maintenance_end
FROM {{classified_records}}
WHERE machine IS NOT NULL AND startdatetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY machine
    ORDER BY startdatetime DESC, enddatetime DESC NULLS LAST, oee_category DESC NULLS LAST, product DESC NULLS LAST) = 1

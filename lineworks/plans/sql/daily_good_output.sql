SELECT product, start_date, sum(goodmadebiscuits)::BIGINT AS good_output
FROM {{classified_records}}
WHERE product IS NOT NULL AND start_date IS NOT NULL AND goodmadebiscuits > 0
GROUP BY 1, 2

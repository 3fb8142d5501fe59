WITH records AS (FROM {{classified_records}} WHERE machine IS NOT NULL AND startdatetime IS NOT NULL),
made AS (
    SELECT machine, startdatetime, min(product) AS product
    FROM records
    WHERE running AND product IS NOT NULL
    GROUP BY 1, 2
)
SELECT earlier.product AS from_product, later.product AS to_product, count(*) AS record_count,
       sum(duration) AS total_minutes, avg(duration) AS mean_minutes
FROM (FROM records WHERE cleaning AND duration > 0) c
ASOF LEFT JOIN made earlier ON c.machine = earlier.machine AND c.startdatetime > earlier.startdatetime
ASOF LEFT JOIN made later ON c.machine = later.machine AND c.startdatetime < later.startdatetime
GROUP BY 1, 2

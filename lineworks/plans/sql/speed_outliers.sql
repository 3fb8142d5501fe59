WITH centred AS (SELECT *, median(speed) OVER (PARTITION BY machine, product) AS median_speed FROM {{record_speeds}})
SELECT machine, product, startdatetime, speed, median_speed,
       0.6745 * (speed - median_speed) / nullif(median(abs(speed - median_speed)) OVER pair, 0) AS score
FROM centred
WINDOW pair AS (PARTITION BY machine, product)
QUALIFY count(*) OVER pair >= 10 AND abs(score) > 3.5

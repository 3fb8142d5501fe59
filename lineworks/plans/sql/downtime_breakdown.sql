SELECT sum(if(cleaning, duration, 0)) AS cc_minutes, sum(if(maintenance, duration, 0)) AS pm_minutes,
       (cc_minutes + pm_minutes) / 60 AS downtime_hours,
       cc_minutes / nullif(cc_minutes + pm_minutes, 0) AS cc_share,
       pm_minutes / nullif(cc_minutes + pm_minutes, 0) AS pm_share
FROM {{classified_records}}

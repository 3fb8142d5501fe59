SELECT count(*) AS row_count, min(startdatetime) AS first_start, max(enddatetime) AS last_end,
       last_end::DATE - first_start::DATE AS days_observed
FROM fact_oee

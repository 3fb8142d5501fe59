SELECT f.*, coalesce(t.target_biscuits_per_hour, 0) AS target_per_hour,
       if(oee_category NOT IN ('NO (No Order)', '0'), duration * target_per_hour / 60 + 0.0, 0) AS expected_output
FROM {{clean_fact}} f
LEFT JOIN {{clean_target_speeds}} t ON f.machine = t.machine AND f.product = t.product

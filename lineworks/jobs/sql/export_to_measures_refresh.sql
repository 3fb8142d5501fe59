WITH fact_oee AS {{fact_csv_parse}}, dim_targetspeeds AS {{exported_targets}}
SELECT * FROM {{machine_performance}}

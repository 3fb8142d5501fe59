SELECT * FROM {{quality_scorecard}} WHERE check_name = 'Fact_OEE - Null Values'

SELECT * FROM {{quality_scorecard}} WHERE check_name = 'Referential Integrity - Machine'

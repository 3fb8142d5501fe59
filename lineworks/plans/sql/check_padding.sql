SELECT * FROM {{quality_scorecard}} WHERE check_name = 'Database - Trailing/Leading Spaces'

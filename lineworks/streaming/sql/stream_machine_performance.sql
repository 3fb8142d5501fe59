SELECT machine, total_output, expected_output, performance FROM {{machine_performance}}

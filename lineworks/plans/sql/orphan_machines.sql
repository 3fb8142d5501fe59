SELECT DISTINCT machine FROM {{clean_fact}} ANTI JOIN dim_machine ON machine = trim(machine_name, ' ')

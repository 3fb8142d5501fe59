SELECT trim(machine_name, ' ') AS machine, min(machine_type) AS listed_type FROM dim_machine GROUP BY 1

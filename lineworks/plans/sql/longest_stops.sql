SELECT coalesce(listed_type, 'Unknown') AS machine_type,
       (row_number() OVER (PARTITION BY machine_type ORDER BY stop_min DESC, stop_start, machine))::INTEGER
           AS stop_rank,
       machine, stop_start, stop_end, stop_min
FROM {{unbroken_stops}} LEFT JOIN {{machine_types}} USING (machine)
QUALIFY stop_rank <= 10

SELECT * FROM {{unbroken_stops}} WHERE stop_min >= 120

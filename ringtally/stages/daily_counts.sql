SELECT * EXCLUDE (duracion_promedio) FROM ({{stages/newest_day_first}})

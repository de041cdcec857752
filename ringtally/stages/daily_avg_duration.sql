SELECT fecha_llamada, duracion_promedio FROM ({{stages/newest_day_first}})

-- The daily figures of the call log rows in `logged`, which the including statement defines.
SELECT
    fecha::DATE AS fecha_llamada,
    count(*) AS total_llamadas,
    count(*) FILTER (estado = 'contestada') AS llamadas_contestadas,
    (sum(duracion_segundos) // count(duracion_segundos))::BIGINT AS duracion_promedio
FROM logged
WHERE fecha IS NOT NULL
GROUP BY ALL

WITH logged AS (FROM call_log WHERE fecha >= TIMESTAMP '2024-02-17 16:20:00')
FROM ({{reports/daily_figures}})
ORDER BY 1 DESC

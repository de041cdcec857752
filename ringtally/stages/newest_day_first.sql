WITH logged AS (FROM call_log)
FROM ({{reports/daily_figures}})
ORDER BY 1 DESC

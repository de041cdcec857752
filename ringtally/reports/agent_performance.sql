SELECT agent_id, agent_label AS agent_name, {{reports/kpi_measures}}, count(DISTINCT call_date) AS days_active
FROM ({{operators/calls}})
WHERE agent_id <> '\N'
GROUP BY ALL

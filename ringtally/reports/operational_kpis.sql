SELECT client_id, call_date, client_name, {{reports/kpi_measures}}, avg((NOT was_answered)::INT) AS abandonment_rate
FROM ({{operators/calls}})
LEFT JOIN (SELECT client_id, min(name) AS client_name FROM client_accounts GROUP BY ALL) USING (client_id)
GROUP BY ALL

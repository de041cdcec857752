SELECT
    client_id, campaign_label AS campaign_name, direction,
    {{reports/kpi_measures}},
    avg((NOT was_answered)::INT) AS abandonment_rate
FROM ({{operators/calls}})
GROUP BY ALL

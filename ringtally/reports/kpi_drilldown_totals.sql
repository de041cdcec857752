SELECT
    CASE grouping(client_id, campaign_label, agent_id)
        WHEN 0 THEN 'agent' WHEN 1 THEN 'campaign' WHEN 3 THEN 'client' ELSE 'centre'
    END AS level,
    period, client_id, campaign_label AS campaign_name, agent_id,
    {{reports/kpi_measures}}
FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period FROM ({{operators/calls}}))
WHERE start_time IS NOT NULL
GROUP BY period, ROLLUP (client_id, campaign_label, agent_id)

WITH loaded AS ({{operators/tickets_per_account}})
SELECT
    client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
    COLUMNS('abandoned_.*')
FROM ({{operators/coarse_summary}})

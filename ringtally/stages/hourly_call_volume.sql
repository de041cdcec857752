SELECT
    client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
    total_calls
FROM ({{plans/summary_full_load}})

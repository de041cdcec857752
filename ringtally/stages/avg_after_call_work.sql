SELECT
    client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
    avg_after_call_work_sec
FROM ({{plans/summary_full_load}})

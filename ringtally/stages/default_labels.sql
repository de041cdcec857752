SELECT * REPLACE (
    coalesce(left(agent_name, 255), 'N/A') AS agent_name,
    coalesce(left(campaign_name, 255), 'N/A') AS campaign_name
)
FROM call_tickets

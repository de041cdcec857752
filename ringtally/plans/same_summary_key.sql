-- Whether the fresh row f replaces the stored row s. Only the two names match when null.
s.client_id = f.client_id AND s.direction = f.direction AND s.marker_type = f.marker_type
AND s.agent_id = f.agent_id
AND coalesce(s.agent_name, 'N/A') = f.agent_name AND coalesce(s.campaign_name, 'N/A') = f.campaign_name
AND s.call_date = f.call_date AND s.call_hour = f.call_hour

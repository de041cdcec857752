-- Whether the fresh row f replaces the stored row s when null matches null.
(s.client_id, s.direction, s.marker_type, s.agent_id, s.call_date, s.call_hour)
IS NOT DISTINCT FROM (f.client_id, f.direction, f.marker_type, f.agent_id, f.call_date, f.call_hour)
AND coalesce(s.agent_name, 'N/A') = f.agent_name
AND coalesce(s.campaign_name, 'N/A') = f.campaign_name

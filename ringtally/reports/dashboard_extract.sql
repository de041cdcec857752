SELECT
    client_id, call_date, campaign_label AS campaign_name, direction, client_name,
    count(*) AS total_calls,
    count(*) FILTER (was_answered) AS total_answered,
    coalesce(sum(handle_sec), 0)::BIGINT AS handle_time_sum,
    count(handle_sec) AS handle_time_count
FROM ({{operators/calls}})
LEFT JOIN (SELECT client_id, min(name) AS client_name FROM client_accounts GROUP BY ALL) USING (client_id)
GROUP BY ALL

SELECT
    client_id, direction, call_hour,
    count(*) AS total_calls,
    count(*) FILTER (was_answered) AS total_answered,
    count(*) FILTER (NOT was_answered) AS total_unanswered,
    count(*) / sum(count(*)) OVER (PARTITION BY client_id, direction) AS share_of_calls
FROM ({{operators/calls}})
GROUP BY client_id, direction, call_hour

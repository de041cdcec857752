SELECT
    client_id, marker_type, attempt,
    count(*) AS calls,
    count(*) FILTER (was_answered) AS contacts,
    contacts / calls AS contact_rate
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY campaign_id, caller ORDER BY start_time))::INT AS attempt
    FROM ({{operators/calls}})
    WHERE direction = 'OUT' AND caller IS NOT NULL
)
GROUP BY client_id, marker_type, attempt

WITH ranked AS (
    SELECT
        *,
        (rank() OVER (PARTITION BY client_id, week_start ORDER BY answered_calls DESC))::INT AS place,
        answered_calls / sum(answered_calls) OVER (PARTITION BY client_id, week_start) AS share_of_week
    FROM (
        SELECT client_id, date_trunc('week', start_time)::DATE AS week_start, agent_id, count(*) AS answered_calls
        FROM ({{operators/calls}})
        WHERE was_answered AND start_time IS NOT NULL
        GROUP BY ALL
    )
)
SELECT r.*, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.client_id IS NOT DISTINCT FROM r.client_id AND p.agent_id = r.agent_id AND p.week_start = r.week_start - 7
WHERE r.place <= 5

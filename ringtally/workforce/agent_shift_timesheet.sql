WITH call_tickets AS (
    FROM main.call_tickets UNION ALL BY NAME FROM agency_tickets
), shifts AS ({{workforce/shift_spans}}), worked AS ({{streaming/stream_agent_sessions}}), shared AS (
    SELECT agent_id, shift_start, date_diff(
        'second',
        greatest(shift_start, date_trunc('second', session_start)),
        least(shift_end, date_trunc('second', session_end))
    ) AS length
    FROM shifts JOIN worked USING (agent_id)
    WHERE length > 0
)
SELECT shifts.*, count(length) AS sessions, coalesce(sum(length), 0)::BIGINT AS session_sec
FROM shifts LEFT JOIN shared USING (agent_id, shift_start)
GROUP BY ALL

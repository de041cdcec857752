WITH days AS (
    SELECT agent_id, day, first(agent_name ORDER BY n DESC, agent_name) AS agent_name
    FROM (
        SELECT agent_id, start_time::DATE AS day, agent_name, count(*) AS n
        FROM call_tickets
        WHERE agent_id <> '\N' AND start_time IS NOT NULL AND agent_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), runs AS (
    SELECT agent_id, agent_name, min(day) AS valid_from, count(*) AS days_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY day)
            - row_number() OVER (PARTITION BY agent_id, agent_name ORDER BY day) AS run
        FROM days
    )
    GROUP BY agent_id, agent_name, run
)
SELECT agent_id, (row_number() OVER history)::INT AS version, agent_name, valid_from, lead(valid_from) OVER history AS valid_to, days_seen
FROM runs
WINDOW history AS (PARTITION BY agent_id ORDER BY valid_from)

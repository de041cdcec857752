WITH inbound AS (FROM ({{operators/calls}}) WHERE direction = 'IN' AND caller IS NOT NULL),
marked AS (
    SELECT client_id, agent_id, EXISTS (
        FROM inbound n
        WHERE n.client_id IS NOT DISTINCT FROM c.client_id AND n.caller = c.caller
            AND n.start_time > c.start_time AND n.start_time <= c.start_time + INTERVAL 72 HOUR
    ) AS followed
    FROM inbound c
    WHERE was_answered
)
SELECT
    client_id, agent_id,
    count(*) AS answered_calls,
    count(*) FILTER (followed) AS followed_calls,
    count(*) FILTER (NOT followed) / count(*) AS resolution_rate
FROM marked
GROUP BY ALL

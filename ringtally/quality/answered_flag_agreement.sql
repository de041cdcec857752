WITH counted AS (
    SELECT
        client_id,
        CASE WHEN agent_id IS NULL THEN 'missing' WHEN agent_id = '\N' THEN 'sentinel' ELSE 'set' END AS agent_state,
        CASE WHEN answer_time IS NULL THEN 'missing' WHEN answer_time = '0000-00-00 00:00:00' THEN 'sentinel' ELSE 'set' END AS answer_state,
        is_answered,
        count(*) AS calls,
        bool_or(was_answered <> coalesce(is_answered = 1, false)) AS disagrees
    FROM ({{operators/calls}})
    GROUP BY ALL
)
SELECT * EXCLUDE (disagrees), calls / sum(calls) OVER (PARTITION BY client_id) AS share_of_client, disagrees FROM counted

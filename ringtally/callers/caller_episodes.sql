WITH marked AS (
    SELECT *, coalesce(start_time > lag(start_time) OVER (PARTITION BY client_id, caller ORDER BY start_time) + INTERVAL 24 HOUR, true) AS opens
    FROM ({{operators/calls}})
    WHERE caller IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY client_id, caller ORDER BY start_time) AS episode FROM marked
), timed AS (
    SELECT *, min(start_time) FILTER (was_answered) OVER (PARTITION BY client_id, caller, episode) AS first_answer FROM numbered
)
SELECT
    client_id, caller,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(*) AS calls,
    count(*) FILTER (was_answered) AS answered_calls,
    count(DISTINCT agent_id) FILTER (was_answered) AS agents,
    count(*) FILTER (first_answer IS NULL OR start_time < first_answer) AS failed_before_answer
FROM timed
GROUP BY client_id, caller, episode

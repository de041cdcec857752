WITH source AS (
    SELECT client_id, call_date, call_hour, count(*) AS calls, count(*) FILTER (was_answered) AS answered
    FROM ({{operators/calls}})
    GROUP BY ALL
), kept AS (
    SELECT client_id, call_date, call_hour, count(*) AS n, sum(total_calls) AS calls, sum(total_answered) AS answered
    FROM stored_summary
    GROUP BY ALL
)
SELECT
    coalesce(s.client_id, k.client_id) AS client_id,
    coalesce(s.call_date, k.call_date) AS call_date,
    coalesce(s.call_hour, k.call_hour) AS call_hour,
    coalesce(s.calls, 0) AS source_calls,
    coalesce(s.answered, 0) AS source_answered,
    coalesce(k.calls, 0)::BIGINT AS stored_calls,
    coalesce(k.answered, 0)::BIGINT AS stored_answered,
    CASE
        WHEN k.n IS NULL THEN 'not_stored'
        WHEN source_calls = 0 THEN 'no_source'
        WHEN stored_calls < source_calls THEN 'undercount'
        WHEN stored_calls > source_calls THEN 'overcount'
        WHEN stored_answered <> source_answered THEN 'answered_differs'
        ELSE 'equal'
    END AS verdict
FROM source s
FULL JOIN kept k ON s.client_id IS NOT DISTINCT FROM k.client_id
    AND s.call_date IS NOT DISTINCT FROM k.call_date AND s.call_hour IS NOT DISTINCT FROM k.call_hour

WITH marked AS (
    SELECT *, coalesce(start_time > max(end_time) OVER (
        PARTITION BY agent_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) + INTERVAL 15 MINUTE, true) AS opens
    FROM ({{streaming/on_time_calls}})
    WHERE was_answered AND end_time >= start_time
)
SELECT
    agent_id,
    min(start_time) AS session_start,
    max(end_time) AS session_end,
    count(*) AS calls,
    sum(greatest(talk_time, 0))::BIGINT AS talk_sec
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY agent_id ORDER BY start_time) AS session FROM marked)
GROUP BY agent_id, session

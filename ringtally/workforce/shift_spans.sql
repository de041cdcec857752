-- The shifts that the sign-in log gives at 16:20.
WITH events AS (
    SELECT DISTINCT agent_id, event_type, date_trunc('second', event_time) AS instant
    FROM agent_logins WHERE agent_id <> '\N' AND event_time IS NOT NULL
), logouts AS (
    FROM events WHERE event_type = 'LOGOUT'
), spans AS (
    SELECT agent_id, instant AS since, least(
        (SELECT min(o.instant) FROM logouts o WHERE o.agent_id = e.agent_id AND o.instant > e.instant),
        instant + INTERVAL 12 HOUR,
        TIMESTAMP '2024-03-18 16:20:00'
    ) AS until
    FROM events e WHERE event_type = 'LOGIN' AND instant < TIMESTAMP '2024-03-18 16:20:00'
), marked AS (
    SELECT *, coalesce(since > max(until) OVER (
        PARTITION BY agent_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM spans
), merged AS (
    SELECT agent_id, min(since) AS shift_start, max(until) AS shift_end
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY agent_id ORDER BY since) AS shift FROM marked)
    GROUP BY agent_id, shift
)
SELECT *, date_diff('second', shift_start, shift_end) AS paid_sec, CASE
    WHEN EXISTS (FROM logouts o WHERE o.agent_id = m.agent_id AND o.instant = shift_end) THEN 'logout'
    WHEN shift_end = TIMESTAMP '2024-03-18 16:20:00' THEN 'open'
    ELSE 'timeout'
END AS ended_by
FROM merged m

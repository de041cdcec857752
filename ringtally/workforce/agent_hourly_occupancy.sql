-- Lists every busy second.
SELECT agent_id, date_trunc('hour', busy) AS hour_start, count(DISTINCT busy) AS busy_sec, busy_sec / 3600 AS occupancy
FROM (
    SELECT agent_id, date_trunc('second', end_time) + to_seconds(unnest(range(-talk_time, greatest(post_call_time, 0)))) AS busy
    FROM ({{operators/calls}})
    WHERE was_answered AND end_time IS NOT NULL AND talk_time > 0
)
GROUP BY 1, 2

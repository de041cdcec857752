WITH queued AS (FROM ({{operators/calls}}) WHERE direction = 'IN' AND queue_time >= 0),
steps AS (
    SELECT
        client_id, wait_sec,
        (SELECT count(*) FROM queued q WHERE q.client_id IS NOT DISTINCT FROM s.client_id AND q.queue_time >= s.wait_sec) AS at_risk,
        abandoned
    FROM (SELECT client_id, queue_time AS wait_sec, count(*) AS abandoned FROM queued WHERE NOT was_answered GROUP BY ALL) s
)
SELECT *, product(1 - abandoned / at_risk) OVER (PARTITION BY client_id ORDER BY wait_sec) AS still_waiting FROM steps

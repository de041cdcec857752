WITH queued AS (
    SELECT *, queue_date + to_seconds(queue_time) AS left_at
    FROM ({{operators/calls}})
    WHERE direction = 'IN' AND campaign_id IS NOT NULL AND queue_date IS NOT NULL AND queue_time >= 0
), placed AS (
    SELECT *, (
        SELECT count(*) FROM queued o
        WHERE o.campaign_id = q.campaign_id AND o.queue_date < q.queue_date AND o.left_at > q.queue_date
    ) AS queue_depth
    FROM queued q
)
SELECT
    client_id, queue_depth,
    count(*) AS calls,
    count(*) FILTER (NOT was_answered) AS abandoned,
    abandoned / calls AS abandonment_rate,
    avg(queue_time) AS avg_wait_sec
FROM placed
GROUP BY client_id, queue_depth

WITH ranked AS (
    SELECT
        client_id, direction, handle_sec,
        100 * count(*) OVER (PARTITION BY client_id, direction ORDER BY handle_sec) AS reached,
        count(*) OVER (PARTITION BY client_id, direction) AS n
    FROM ({{operators/calls}})
    WHERE was_answered AND handle_sec >= 0
), capped AS (
    SELECT *, min(handle_sec) FILTER (reached >= 99 * n) OVER (PARTITION BY client_id, direction) AS cap FROM ranked
)
SELECT
    client_id, direction,
    count(*) AS calls,
    min(handle_sec) FILTER (reached >= 50 * n) AS p50_sec,
    min(handle_sec) FILTER (reached >= 90 * n) AS p90_sec,
    min(cap) AS p99_sec,
    max(handle_sec) AS max_sec,
    avg(handle_sec) FILTER (handle_sec <= cap) AS trimmed_mean_sec
FROM capped
GROUP BY ALL

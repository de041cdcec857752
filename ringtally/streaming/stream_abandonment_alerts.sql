SELECT
    client_id, window_start,
    count(*) AS calls,
    count(*) FILTER (NOT was_answered) AS abandoned,
    abandoned / calls AS abandonment_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, start_time) - to_minutes(unnest([0, 5, 10, 15, 20, 25])) AS window_start
    FROM ({{streaming/on_time_calls}})
    WHERE direction = 'IN'
)
GROUP BY client_id, window_start
HAVING calls >= 5 AND abandoned * 10 >= calls * 3

WITH counted AS (
    SELECT client_id, call_date = DATE '2024-03-18' AS is_today, call_hour AS started, unnest(range(17))::INT AS shown
    FROM ({{operators/calls}})
    WHERE DATE '2024-03-18' - call_date IN (0, 7, 14, 21, 28) AND start_time::TIME < TIME '16:20:00'
)
SELECT
    client_id,
    shown AS call_hour,
    count(*) FILTER (is_today AND started = shown) AS calls_today,
    count(*) FILTER (is_today AND started <= shown) AS cumulative_today,
    count(*) FILTER (NOT is_today AND started <= shown) / 4 AS cumulative_usual,
    cumulative_today / nullif(cumulative_usual, 0) AS pace
FROM counted
GROUP BY client_id, shown

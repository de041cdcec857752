-- Tries every instant at which a call's share of a day begins.
WITH pieces AS (
    SELECT client_id, midnight::DATE AS call_date, greatest(start_time, midnight) AS start_time, end_time
    FROM (
        SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
        FROM call_tickets
        WHERE status <> 'RECORDING' AND end_time > start_time
    )
), levels AS (
    SELECT
        i.client_id, i.call_date, i.start_time,
        count(*) AS active,
        count(*) FILTER (p.start_time <= i.start_time AND i.start_time < p.end_time) AS in_progress
    FROM (SELECT DISTINCT client_id, call_date, start_time FROM pieces) i
    JOIN pieces p ON p.client_id IS NOT DISTINCT FROM i.client_id AND p.call_date = i.call_date
    GROUP BY ALL
)
SELECT
    client_id, call_date,
    max(active) AS calls_active,
    max(in_progress) AS peak_calls,
    first(start_time ORDER BY in_progress DESC, start_time) AS peak_at
FROM levels
GROUP BY ALL

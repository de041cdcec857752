SELECT
    client_id,
    TIMESTAMP '2024-03-18 14:20:00' AS cutoff,
    count(*) FILTER (start_time < TIMESTAMP '2024-03-18 14:20:00') AS tickets_before,
    count(start_time) - tickets_before AS tickets_since
FROM call_tickets
GROUP BY client_id
